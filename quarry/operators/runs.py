"""Run results and the execution history.

A run result is one delivery of a remote run's JSON payload; the same run can
be delivered more than once, and rows equal in ``run_id`` are copies.  The
execution history is append-only, one row per attempt.  Statuses are compared
exactly: only ``'SUCCESS'`` is a success.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.lists import strip_space
from quarry.functions.runs import run_fields, run_status
from quarry.operators.ranking import with_running_totals
from quarry.session import checkpoint
from quarry.sources.tables import read_if_exists

SUCCESS = "SUCCESS"


def distinct_runs(run_results: DataFrame) -> DataFrame:
    """One row per run_id; repeated deliveries of a run are copies."""
    return run_results.dropDuplicates(["run_id"])


def run_fields_table(run_results: DataFrame) -> DataFrame:
    """State fields, message and duration of every distinct run."""
    return distinct_runs(run_results).select("run_id", "script_id", *run_fields(F.col("payload")))


def classified_runs(run_results: DataFrame) -> DataFrame:
    """Every distinct run with its fields and its SUCCESS / FAILED status."""
    runs = distinct_runs(run_results).select("run_id", "script_id", "finished_at", *run_fields(F.col("payload")))
    return runs.withColumn("status", run_status(F.col("life_cycle_state"), F.col("result_state")))


def classify_runs(run_results: DataFrame) -> DataFrame:
    """run_id, script_id, finished_at and status of every distinct run."""
    return classified_runs(run_results).select("run_id", "script_id", "finished_at", "status")


def history_rows(run_results: DataFrame) -> DataFrame:
    """Execution-history rows for a batch of run results, keyed by run_id."""
    return classified_runs(run_results).select(
        "run_id",
        "script_id",
        "status",
        F.col("finished_at").alias("execution_time"),
        "execution_duration",
        F.col("state_message").alias("error_message"),
    )


def expected_durations(run_results: DataFrame) -> DataFrame:
    """(script_id, expected_s): how long each script's latest successful run took; runs without a duration don't count."""
    timed = classified_runs(run_results).where((F.col("status") == F.lit(SUCCESS)) & (F.col("execution_duration") > 0))
    latest = F.max_by("execution_duration", F.struct("finished_at", "run_id"))
    return timed.where("script_id IS NOT NULL").groupBy("script_id").agg(latest.alias("expected_s"))


def append_history(run_results: DataFrame, history_path: str) -> DataFrame:
    """Append one row per run to the execution history, unless it is there; return the rows appended.

    The history is the table that readiness is judged by.  Its older rows may
    lack ``run_id``; they stay as they are.  New rows are found by an anti-join
    on ``run_id`` and pinned by a checkpoint, so that the append never reads
    what it writes.  Replaying a batch appends nothing.  Two writers that append
    the same runs at once could both see them as new: one at a time is assumed.
    """
    rows = history_rows(run_results)
    recorded = read_if_exists(run_results.sparkSession, history_path, schema="run_id long")
    if recorded is not None:
        rows = rows.join(recorded.where("run_id IS NOT NULL"), "run_id", "left_anti")
    new_rows = checkpoint(rows)
    new_rows.write.mode("append").parquet(history_path)
    return new_rows


def run_summary(run_results: DataFrame) -> DataFrame:
    """Attempted scripts (ascending), their number, and run counts by status."""
    runs = classify_runs(run_results)
    scripts = runs.select("script_id").distinct().agg(
        F.sort_array(F.collect_list("script_id")).alias("executed_scripts"), F.count(F.lit(1)).alias("total")
    )
    listing = scripts.select(F.struct("executed_scripts", "total")).scalar()
    counts = runs.agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("status") == SUCCESS).alias("n_success"),
        F.count_if(F.col("status") != SUCCESS).alias("n_failed"),
    )
    return counts.withColumn("_l", listing).select(
        F.coalesce(F.col("_l.executed_scripts"), F.array().cast("array<bigint>")).alias("executed_scripts"),
        F.coalesce(F.col("_l.total"), F.lit(0)).cast("long").alias("total_executed"),
        "n_runs",
        "n_success",
        "n_failed",
    )


def cluster_load(run_results: DataFrame) -> DataFrame:
    """(hour_start, peak_running, mean_running) for every clock hour in which some run was active.

    A run is active from ``finished_at`` minus its duration (included) until
    ``finished_at`` (excluded).  Runs without a duration above 0 are left out.

    Every start counts +1 and every end -1.  Their running sum is the number of
    active runs from one such instant to the next, so no two runs are compared, and
    a long run is two events however many hours it spans.  Hours are put together
    from the events within them and the number of runs that reach into them.
    """
    hour_length = 3_600_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    end = (F.expr("CAST(CAST(_since AS INTERVAL SECOND) AS DECIMAL(20, 6))") * 1_000_000).cast("long")
    runs = classified_runs(run_results).where("execution_duration > 0").withColumn("_since", F.col("finished_at") - epoch)
    events = runs.select(
        F.explode(
            F.array(
                F.struct((end - F.col("execution_duration") * 1_000_000).alias("at"), F.lit(1).alias("change")),
                F.struct(end.alias("at"), F.lit(-1).alias("change")),
            )
        ).alias("e")
    ).select("e.*")
    changes = events.groupBy("at").agg(F.sum("change").alias("change"))
    changes = with_running_totals(changes, [], ["at"], {"running": "change"})
    hours = (
        changes.groupBy(F.expr(f"at - pmod(at, {hour_length})").alias("start"))
        .agg(
            F.min("at").alias("first"),
            F.max("running").alias("peak"),
            F.max_by("running", "at").alias("after"),
            F.sum("change").alias("change"),
            F.sum(F.col("change") * (hour_length - F.expr(f"pmod(at, {hour_length})"))).alias("gained"),
        )
        .withColumn("before", F.col("after") - F.col("change"))
    )
    # One row per clock hour with events, so few that one task can order them.
    following = F.lead("start").over(Window.orderBy("start"))
    hours = hours.withColumn("next", following)
    reaching_in = F.when(F.col("first") > F.col("start"), F.col("before"))
    with_events = hours.select(
        "start", F.greatest("peak", reaching_in).alias("peak"), (F.col("before") * hour_length + F.col("gained")).alias("busy")
    )
    between = F.sequence(F.col("start") + hour_length, F.col("next") - hour_length, F.lit(hour_length))
    without_events = hours.where((F.col("after") > 0) & (F.col("next") > F.col("start") + hour_length)).select(
        F.explode(between).alias("start"), F.col("after").alias("peak"), (F.col("after") * hour_length).alias("busy")
    )
    every = with_events.unionByName(without_events).where("busy > 0")
    since = F.make_dt_interval(hours=(F.col("start") / hour_length).cast("int"))
    return every.select(
        (epoch + since).alias("hour_start"),
        F.col("peak").cast("long").alias("peak_running"),
        (F.col("busy") / hour_length).alias("mean_running"),
    )


def failure_causes(history: DataFrame) -> DataFrame:
    """The failed attempts by cause: the first line of their message that is not blank, with '#' for every number.

    Returns ``cause`` ('' without a message), ``n_failures``, ``n_scripts``,
    ``n_never_succeeded`` (scripts that no attempt ever succeeded for), ``lost_s``
    (seconds spent), ``first_seen`` and ``last_seen``.  Attempts are combined per cause and
    script first, so one very common error is no single task's work.
    """
    lines = F.transform(F.split("error_message", "[\n\r]"), strip_space)
    line = F.coalesce(F.get(F.filter(lines, lambda x: x != ""), F.lit(0)), F.lit(""))
    per_script = (
        history.where(F.col("status") == F.lit("FAILED"))
        .groupBy(F.regexp_replace(line, "[0-9]+", "#").alias("cause"), "script_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("execution_duration").alias("lost"),
            F.min("execution_time").alias("first"),
            F.max("execution_time").alias("last"),
        )
    )
    done = completed_scripts(history).withColumn("done", F.lit(True))
    return (
        per_script.join(done, "script_id", "left")
        .groupBy("cause")
        .agg(
            F.sum("n").alias("n_failures"),
            F.count("*").alias("n_scripts"),
            F.count_if(F.col("done").isNull()).alias("n_never_succeeded"),
            F.coalesce(F.sum("lost"), F.lit(0)).cast("long").alias("lost_s"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def successes(history: DataFrame) -> DataFrame:
    return history.where(F.col("status") == F.lit(SUCCESS))


def completed_scripts(history: DataFrame) -> DataFrame:
    """Scripts with at least one exact 'SUCCESS' in the history, at any time."""
    return successes(history).select("script_id").distinct()


def last_success(history: DataFrame) -> DataFrame:
    """Latest non-NULL success time per script (NULL if all are NULL)."""
    return (
        successes(history)
        .groupBy("script_id")
        .agg(F.max("execution_time").alias("last_execution"))
        .withColumn("status", F.lit(SUCCESS))
    )


def script_run_stats(history: DataFrame) -> DataFrame:
    """Attempts, successes, failures, other statuses, durations and time span per script."""
    status = F.col("status")
    stats = history.groupBy("script_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(status == F.lit(SUCCESS)).alias("n_success"),
        F.count_if(status == F.lit("FAILED")).alias("n_failed"),
        F.sum("execution_duration").alias("total_duration"),
        F.min("execution_time").alias("first_time"),
        F.max("execution_time").alias("last_time"),
    )
    return stats.select(
        "script_id",
        "n_attempts",
        "n_success",
        "n_failed",
        (F.col("n_attempts") - F.col("n_success") - F.col("n_failed")).alias("n_other"),
        (F.col("n_success") / F.col("n_attempts")).alias("success_rate"),
        F.col("total_duration").cast("long").alias("total_duration"),
        "first_time",
        "last_time",
    )


def failure_streaks(history: DataFrame) -> DataFrame:
    """Per script: its latest success time and the failures recorded after it.

    Only rows with a time can be ordered: ``n_failures_since`` counts timed
    'FAILED' rows later than the latest timed success (all timed failures when
    there is none) and ``last_failure`` is the latest timed failure.  The
    latest success per script is aggregated first, so the second pass joins a
    table of one row per script.
    """
    timed = history.where(F.col("execution_time").isNotNull())
    latest = timed.where(F.col("status") == F.lit(SUCCESS)).groupBy("script_id").agg(
        F.max("execution_time").alias("last_success")
    )
    failed = timed.where(F.col("status") == F.lit("FAILED")).select("script_id", "execution_time")
    after = F.col("last_success").isNull() | (F.col("execution_time") > F.col("last_success"))
    streaks = failed.join(latest, "script_id", "left").groupBy("script_id").agg(
        F.count_if(after).alias("n_failures_since"), F.max("execution_time").alias("last_failure")
    )
    scripts = history.select("script_id").distinct()
    out = scripts.join(latest, "script_id", "left").join(streaks, "script_id", "left")
    return out.select(
        "script_id",
        "last_success",
        F.coalesce(F.col("n_failures_since"), F.lit(0)).cast("long").alias("n_failures_since"),
        "last_failure",
    )


def update_time(as_of: dt.datetime | None) -> Column:
    """The time of an update: ``as_of`` if given, else one time read when the job runs."""
    if as_of is None:
        return F.localtimestamp()
    # Parsed from text, so the session and process time zones cannot shift it.
    return F.to_timestamp_ntz(F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")))


def stamp_time(catalog: DataFrame, run_results: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Catalog scripts with at least one run, each with the update time."""
    ran = run_results.select("script_id").distinct()
    return catalog.select("script_id").join(ran, "script_id", "left_semi").select(
        "script_id", update_time(as_of).alias("stamped_at")
    )


def latest_outcomes(run_results: DataFrame) -> DataFrame:
    """Status and duration of each script's latest run (largest finished_at, then run_id)."""
    runs = classified_runs(run_results)
    return runs.groupBy("script_id").agg(
        F.max_by(F.struct("status", "execution_duration"), F.struct("finished_at", "run_id")).alias("_latest")
    )


def status_update(catalog: DataFrame, run_results: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The catalog with each run script's status, duration and update time replaced."""
    latest = latest_outcomes(run_results)
    joined = catalog.join(latest, "script_id", "left")
    hit = F.col("_latest").isNotNull()
    return joined.select(
        "script_id",
        "script_name",
        "script_path",
        "dependencies",
        "sql_dependencies",
        F.when(hit, F.col("_latest.status")).otherwise(F.col("execution_status")).alias("execution_status"),
        F.when(hit, update_time(as_of)).otherwise(F.col("last_execution_time")).alias("last_execution_time"),
        F.when(hit, F.col("_latest.execution_duration"))
        .otherwise(F.col("execution_duration"))
        .cast("long")
        .alias("execution_duration"),
    )
