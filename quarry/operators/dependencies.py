"""Script-dependency analytics over the script catalog.

A catalog row lists the files a script needs (``dependencies``) and the
scripts it runs after (``sql_dependencies``), both as comma-separated text.
A script is *pending* unless its catalog status is exactly ``'SUCCESS'``.  A
file requirement is met when the landing folder listing holds that exact
name; a script requirement is met when the execution history holds an exact
``'SUCCESS'`` for that script at any time.  No requirements means met.

The lists become edge tables — ``(script_id, file_name)`` and
``(script_id, dep_id)`` — so every question is a join or an aggregation.
Requirements shared by many scripts are hot join keys; adaptive execution
splits skewed partitions of those joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.lists import distinct_sorted, parse_id_list, parse_name_list
from quarry.operators.runs import classified_runs, completed_scripts

SUCCESS = "SUCCESS"


def _no_ids():
    return F.array().cast("array<bigint>")


def _no_names():
    return F.array().cast("array<string>")


def pending_scripts(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose status is not exactly 'SUCCESS' (NULL and variants are pending)."""
    return catalog.where(~F.col("execution_status").eqNullSafe(F.lit(SUCCESS)))


def name_lists(catalog: DataFrame) -> DataFrame:
    """script_id and its file names, in written order, repeats kept."""
    return catalog.select("script_id", parse_name_list(F.col("dependencies")).alias("file_names"))


def id_lists(catalog: DataFrame) -> DataFrame:
    """script_id and its upstream script ids, in written order, repeats kept."""
    return catalog.select("script_id", parse_id_list(F.col("sql_dependencies")).alias("sql_ids"))


def file_edges(scripts: DataFrame) -> DataFrame:
    """Distinct (script_id, file_name) requirements."""
    return scripts.select(
        "script_id", F.explode(F.array_distinct(parse_name_list(F.col("dependencies")))).alias("file_name")
    )


def script_edges(scripts: DataFrame) -> DataFrame:
    """Distinct (script_id, dep_id) requirements."""
    return scripts.select(
        "script_id", F.explode(F.array_distinct(parse_id_list(F.col("sql_dependencies")))).alias("dep_id")
    )


def landing_names(landing: DataFrame) -> DataFrame:
    return landing.select("file_name").distinct()


def missing_file_edges(scripts: DataFrame, landing: DataFrame) -> DataFrame:
    """Requirements on files the landing listing lacks (exact names)."""
    return file_edges(scripts).join(landing_names(landing), "file_name", "left_anti")


def unmet_script_edges(scripts: DataFrame, history: DataFrame) -> DataFrame:
    """Requirements on scripts without an exact 'SUCCESS' in the history."""
    done = completed_scripts(history).withColumnRenamed("script_id", "dep_id")
    return script_edges(scripts).join(done, "dep_id", "left_anti")


def file_deps_met(catalog: DataFrame, landing: DataFrame) -> DataFrame:
    """Per pending script: whether every required file is listed, and how many are not."""
    pending = pending_scripts(catalog)
    missing = missing_file_edges(pending, landing).groupBy("script_id").agg(F.count(F.lit(1)).alias("_missing"))
    return (
        pending.select("script_id")
        .join(missing, "script_id", "left")
        .select(
            "script_id",
            F.coalesce(F.col("_missing"), F.lit(0)).cast("long").alias("n_missing"),
        )
        .select("script_id", (F.col("n_missing") == 0).alias("file_deps_met"), "n_missing")
    )


def sql_deps_met(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Per pending script: its distinct upstream ids and whether all have succeeded."""
    pending = pending_scripts(catalog)
    unmet = unmet_script_edges(pending, history).groupBy("script_id").agg(F.count(F.lit(1)).alias("_unmet"))
    ids = pending.select("script_id", distinct_sorted(parse_id_list(F.col("sql_dependencies"))).alias("sql_deps"))
    return ids.join(unmet, "script_id", "left").select(
        "script_id", "sql_deps", F.col("_unmet").isNull().alias("sql_deps_met")
    )


def readiness(catalog: DataFrame, history: DataFrame, landing: DataFrame) -> DataFrame:
    """Per pending script: name, path, both met flags, upstream ids and ``execution_ready``."""
    pending = pending_scripts(catalog)
    missing = missing_file_edges(pending, landing).groupBy("script_id").agg(F.count(F.lit(1)).alias("_missing"))
    unmet = unmet_script_edges(pending, history).groupBy("script_id").agg(F.count(F.lit(1)).alias("_unmet"))
    base = pending.select(
        "script_id",
        "script_name",
        "script_path",
        distinct_sorted(parse_id_list(F.col("sql_dependencies"))).alias("sql_deps"),
    )
    out = base.join(missing, "script_id", "left").join(unmet, "script_id", "left")
    files_ok = F.col("_missing").isNull()
    sql_ok = F.col("_unmet").isNull()
    return out.select(
        "script_id",
        "script_name",
        "script_path",
        files_ok.alias("file_deps_met"),
        "sql_deps",
        sql_ok.alias("sql_deps_met"),
        (files_ok & sql_ok).alias("execution_ready"),
    )


def downstream_edges(catalog: DataFrame) -> DataFrame:
    """(dep_id, script_id) pairs where both ends are pending: the scalable form of the lists."""
    pending = pending_scripts(catalog)
    ids = pending.select(F.col("script_id").alias("dep_id"))
    return script_edges(pending).join(ids, "dep_id", "left_semi").select("dep_id", "script_id")


def downstream_scripts(catalog: DataFrame) -> DataFrame:
    """Per pending script, the ascending ids of pending scripts that list it directly."""
    lists = downstream_edges(catalog).groupBy("dep_id").agg(
        F.array_sort(F.collect_list("script_id")).alias("downstream_scripts")
    )
    pending = pending_scripts(catalog).select("script_id")
    return pending.join(lists.withColumnRenamed("dep_id", "script_id"), "script_id", "left").select(
        "script_id", F.coalesce(F.col("downstream_scripts"), _no_ids()).alias("downstream_scripts")
    )


def dependency_graph(catalog: DataFrame, history: DataFrame, landing: DataFrame) -> DataFrame:
    """One row per pending script: readiness plus its direct pending dependants."""
    ready = readiness(catalog, history, landing)
    down = downstream_scripts(catalog)
    return ready.join(down, "script_id", "left").select(
        "script_id",
        "script_name",
        "script_path",
        "file_deps_met",
        "sql_deps",
        "sql_deps_met",
        "execution_ready",
        F.coalesce(F.col("downstream_scripts"), _no_ids()).alias("downstream_scripts"),
    )


def ready_scripts(catalog: DataFrame, history: DataFrame, landing: DataFrame) -> DataFrame:
    """Pending scripts whose files are listed and whose upstream scripts have all succeeded."""
    return readiness(catalog, history, landing).where("execution_ready").select(
        "script_id", "script_name", "script_path"
    )


def script_id_lists(catalog: DataFrame, history: DataFrame, landing: DataFrame) -> DataFrame:
    """Two named lists: every pending id ('all_scripts') and the ready ids ('ready_scripts')."""
    ready = readiness(catalog, history, landing).select("script_id", "execution_ready")
    tagged = ready.select(
        "script_id",
        F.explode(
            F.when(F.col("execution_ready"), F.array(F.lit("all_scripts"), F.lit("ready_scripts"))).otherwise(
                F.array(F.lit("all_scripts"))
            )
        ).alias("list_name"),
    )
    lists = tagged.groupBy("list_name").agg(F.array_sort(F.collect_list("script_id")).alias("script_ids"))
    names = catalog.sparkSession.createDataFrame([("all_scripts",), ("ready_scripts",)], "list_name string")
    out = names.join(lists, "list_name", "left").select(
        "list_name", F.coalesce(F.col("script_ids"), _no_ids()).alias("script_ids")
    )
    return out.withColumn("n_ids", F.size("script_ids").cast("long"))


def completion_check(catalog: DataFrame, history: DataFrame, landing: DataFrame) -> DataFrame:
    """Whether nothing pending is ready, with the pending, ready and blocked counts."""
    counts = readiness(catalog, history, landing).agg(
        F.count(F.lit(1)).alias("n_pending"), F.count_if("execution_ready").alias("n_ready")
    )
    return counts.select(
        (F.col("n_ready") == 0).alias("all_complete"),
        "n_pending",
        "n_ready",
        (F.col("n_pending") - F.col("n_ready")).alias("n_blocked"),
    )


def blocked_scripts(catalog: DataFrame, history: DataFrame, landing: DataFrame) -> DataFrame:
    """Pending scripts not ready, with their missing files and unfinished upstream scripts."""
    pending = pending_scripts(catalog)
    files = missing_file_edges(pending, landing).groupBy("script_id").agg(
        F.array_sort(F.collect_list("file_name")).alias("missing_files")
    )
    scripts = unmet_script_edges(pending, history).groupBy("script_id").agg(
        F.array_sort(F.collect_list("dep_id")).alias("unmet_scripts")
    )
    out = files.join(scripts, "script_id", "full")
    return out.select(
        "script_id",
        F.coalesce(F.col("missing_files"), _no_names()).alias("missing_files"),
        F.coalesce(F.col("unmet_scripts"), _no_ids()).alias("unmet_scripts"),
    )


def missing_files(catalog: DataFrame, landing: DataFrame) -> DataFrame:
    """Required names missing from the landing listing, with the number of pending scripts waiting."""
    missing = missing_file_edges(pending_scripts(catalog), landing)
    return missing.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_scripts"))


def unknown_dependencies(catalog: DataFrame) -> DataFrame:
    """(script_id, unknown_id) for every listed upstream id that names no catalog script."""
    known = catalog.select(F.col("script_id").alias("dep_id"))
    return script_edges(catalog).join(known, "dep_id", "left_anti").select(
        "script_id", F.col("dep_id").alias("unknown_id")
    )


def catalog_history_disagreement(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Catalog scripts whose catalog status and history disagree on success."""
    done = completed_scripts(history).withColumn("_done", F.lit(True))
    flags = catalog.select("script_id", "execution_status").join(done, "script_id", "left")
    out = flags.select(
        "script_id",
        "execution_status",
        F.col("execution_status").eqNullSafe(F.lit(SUCCESS)).alias("catalog_success"),
        F.coalesce(F.col("_done"), F.lit(False)).alias("history_success"),
    )
    return out.where(F.col("catalog_success") != F.col("history_success"))


def newly_ready(
    catalog: DataFrame, history: DataFrame, landing: DataFrame, completions: DataFrame
) -> DataFrame:
    """Scripts that a batch of completions frees.

    ``completions`` holds (script_id, status).  Candidates are pending scripts
    whose files are all listed and which wait on at least one script before
    the batch.  Each of those unmet parents must have a 'SUCCESS' in the batch;
    failures meet nothing.  A script that itself succeeded in the batch is not
    reported.
    """
    pending = pending_scripts(catalog)
    files_ok = pending.select("script_id").join(
        missing_file_edges(pending, landing).select("script_id"), "script_id", "left_anti"
    )
    batch_ok = completions.where(F.col("status") == F.lit(SUCCESS)).select("script_id").distinct()
    unmet = unmet_script_edges(pending, history).join(files_ok, "script_id", "left_semi")
    freed_by = batch_ok.select(F.col("script_id").alias("dep_id"), F.lit(True).alias("_freed"))
    freed = (
        unmet.join(freed_by, "dep_id", "left")
        .groupBy("script_id")
        .agg(F.bool_and(F.coalesce(F.col("_freed"), F.lit(False))).alias("_all"))
        .where("_all")
    )
    return freed.select("script_id").join(batch_ok, "script_id", "left_anti")


def premature_runs(catalog: DataFrame, history: DataFrame, run_results: DataFrame) -> DataFrame:
    """Runs that started before all their upstream scripts had succeeded.

    Returns ``run_id``, ``script_id``, ``started_at`` (the end minus the duration),
    ``unmet_scripts`` (the upstream ids without a success by then, ascending) and
    ``succeeded``, whether the run itself was a success.  Failures undo nothing, so an
    upstream script's first success decides; one without a time counts as earlier than all.
    """
    runs = classified_runs(run_results)
    good = F.col("status") == F.lit(SUCCESS)
    successes = runs.where(good).select(F.col("script_id").alias("dep_id"), F.col("finished_at").alias("at"))
    successes = successes.unionByName(
        history.where(good).select(F.col("script_id").alias("dep_id"), F.col("execution_time").alias("at"))
    )
    first = successes.groupBy("dep_id").agg(F.min("at").alias("_first"), F.bool_or(F.col("at").isNull()).alias("_always"))
    started = F.col("finished_at") - F.make_dt_interval(secs=F.col("execution_duration"))
    needs = script_edges(catalog).join(first, "dep_id", "left")
    met = F.coalesce(F.col("_always") | (F.col("_first") <= F.col("started_at")), F.lit(False))
    return (
        runs.select("run_id", "script_id", started.alias("started_at"), good.alias("succeeded"))
        .join(needs, "script_id")
        .where(~met)
        .groupBy("run_id", "script_id", "started_at", "succeeded")
        .agg(F.array_sort(F.collect_list("dep_id")).alias("unmet_scripts"))
        .select("run_id", "script_id", "started_at", "unmet_scripts", "succeeded")
    )


def landing_file_staleness(catalog: DataFrame, history: DataFrame, landing: DataFrame) -> DataFrame:
    """Landing files pending scripts need that have not changed since their readers last succeeded.

    A file's readers are the catalog scripts listing it.  It is stale when it
    has at least one pending reader, every reader has a timed exact
    'SUCCESS', and its ``modified_at`` is older than the oldest of those
    latest successes: running the pending readers now would process input
    that every reader has already consumed.  Files read by many scripts are
    hot keys; the per-file aggregation combines them map-side.
    """
    last = (
        history.where((F.col("status") == F.lit(SUCCESS)) & F.col("execution_time").isNotNull())
        .groupBy("script_id")
        .agg(F.max("execution_time").alias("_last"))
    )
    readers = file_edges(catalog)
    flags = catalog.select("script_id", (~F.col("execution_status").eqNullSafe(F.lit(SUCCESS))).alias("_pending"))
    per_file = (
        readers.join(flags, "script_id")
        .join(last, "script_id", "left")
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("_readers"),
            F.count("_last").alias("_timed"),
            F.count_if("_pending").alias("n_pending_readers"),
            F.min("_last").alias("oldest_reader_success"),
        )
    )
    stale = per_file.where((F.col("n_pending_readers") > 0) & (F.col("_readers") == F.col("_timed"))).join(
        landing.select("file_name", "modified_at"), "file_name"
    )
    return stale.where(F.col("modified_at") < F.col("oldest_reader_success")).select(
        "file_name",
        "modified_at",
        F.col("n_pending_readers").cast("long").alias("n_pending_readers"),
        "oldest_reader_success",
    )

