"""Run payload decoding, classification, history appends and catalog snapshots."""

import datetime as dt

import pytest

from quarry.operators import runs as ops
from quarry.session import work_path

# Made-up run payloads covering each decoding case.
PAYLOADS = [
    (1, 10, '{"state":{"life_cycle_state":"TERMINATED","result_state":"SUCCESS"},"execution_duration":5}'),
    (2, 10, '{"execution_duration":7,"extra":1,"state":{"result_state":"SUCCESS","life_cycle_state":"TERMINATED","state_message":"ok"}}'),
    (3, 11, '{"state":{"life_cycle_state":"RUNNING"}}'),
    (4, 11, '{"state":{"life_cycle_state":"TERMINATED","result_state":"SUCCESS"},"execution_dur'),
    (5, 12, None),
    (6, 12, '{"state":{"life_cycle_state":"TERMINATED"},"execution_duration":3}'),
    (7, 13, '{"state":{"life_cycle_state":"TERMINATED","result_state":"FAILED","state_message":"boom"}}'),
    (7, 13, '{"state":{"life_cycle_state":"TERMINATED","result_state":"FAILED","state_message":"boom"}}'),
]


@pytest.fixture(scope="module")
def results(spark):
    base = dt.datetime(2026, 3, 1)
    rows = [(r, s, base + dt.timedelta(minutes=r), p) for r, s, p in PAYLOADS]
    return spark.createDataFrame(rows, "run_id long, script_id long, finished_at timestamp_ntz, payload string")


def test_fields_and_defaults(results):
    got = {r.run_id: r for r in ops.run_fields_table(results).collect()}
    assert len(got) == 7
    assert (got[1].state_message, got[1].execution_duration) == ("", 5)
    assert (got[2].state_message, got[2].execution_duration) == ("ok", 7)
    assert (got[4].life_cycle_state, got[4].state_message, got[4].execution_duration) == (None, "", 0)
    assert (got[5].life_cycle_state, got[5].execution_duration) == (None, 0)
    assert got[6].result_state is None and got[6].execution_duration == 3


def test_classification(results):
    got = {r.run_id: r.status for r in ops.classify_runs(results).collect()}
    assert got == {1: "SUCCESS", 2: "SUCCESS", 3: "FAILED", 4: "FAILED", 5: "FAILED", 6: "FAILED", 7: "FAILED"}


def test_summary(results):
    r = ops.run_summary(results).first()
    assert list(r.executed_scripts) == [10, 11, 12, 13]
    assert (r.total_executed, r.n_runs, r.n_success, r.n_failed) == (4, 7, 2, 5)


def test_history_append_replay_adds_nothing(spark, results):
    path = work_path(spark, "test-history")
    first = ops.append_history(results, path)
    assert first.count() == 7
    again = ops.append_history(results, path)
    assert again.count() == 0
    assert spark.read.parquet(path).count() == 7
    row = {r.run_id: r for r in spark.read.parquet(path).collect()}[7]
    assert (row.status, row.error_message) == ("FAILED", "boom")


def test_history_of_older_rows_is_the_one_that_grows(spark, results):
    path = work_path(spark, "test-history")
    old = [(11, "SUCCESS", None, 3, ""), (11, "SUCCESS", None, 3, "")]
    columns = "script_id long, status string, execution_time timestamp_ntz, execution_duration long, error_message string"
    spark.createDataFrame(old, columns).write.parquet(path)
    assert ops.append_history(results, path).count() == 7
    assert ops.append_history(results, path).count() == 0
    history = spark.read.schema("run_id long, " + columns).parquet(path)
    assert [tuple(r)[1:] for r in history.where("run_id IS NULL").collect()] == old
    assert sorted(r.script_id for r in ops.completed_scripts(history).collect()) == [10, 11]


def test_status_update_uses_latest_run(spark, results):
    catalog = spark.createDataFrame(
        [(10, "a", "p", None, None, "PENDING", None, None), (99, "b", "p", None, None, "FAILED", None, 4)],
        "script_id long, script_name string, script_path string, dependencies string, sql_dependencies string, "
        "execution_status string, last_execution_time timestamp_ntz, execution_duration long",
    )
    as_of = dt.datetime(2026, 4, 1, 12, 0)
    got = {r.script_id: r for r in ops.status_update(catalog, results, as_of).collect()}
    assert (got[10].execution_status, got[10].execution_duration, got[10].last_execution_time) == ("SUCCESS", 7, as_of)
    assert (got[99].execution_status, got[99].execution_duration, got[99].last_execution_time) == ("FAILED", 4, None)


def test_stamp_time_is_one_time(spark, results):
    catalog = spark.createDataFrame([(10,), (11,), (50,)], "script_id long")
    rows = ops.stamp_time(catalog, results).collect()
    assert sorted(r.script_id for r in rows) == [10, 11]
    assert len({r.stamped_at for r in rows}) == 1
    fixed = dt.datetime(2026, 1, 2, 3, 4, 5)
    assert {r.stamped_at for r in ops.stamp_time(catalog, results, fixed).collect()} == {fixed}


def test_history_statistics(spark):
    rows = [(1, "SUCCESS", None, 5), (1, "success", None, None), (1, "FAILED", dt.datetime(2026, 3, 2), 1), (2, None, None, None)]
    hist = spark.createDataFrame(rows, "script_id long, status string, execution_time timestamp_ntz, execution_duration long")
    stats = {r.script_id: r for r in ops.script_run_stats(hist).collect()}
    assert (stats[1].n_attempts, stats[1].n_success, stats[1].n_failed, stats[1].n_other) == (3, 1, 1, 1)
    assert stats[2].total_duration is None and stats[2].success_rate == 0.0
    last = {r.script_id: r.last_execution for r in ops.last_success(hist).collect()}
    assert last == {1: None}


def test_cluster_load_by_hand(spark):
    """Made-up runs: touching ones, one that spans hours without events, one that ends on the hour, unusable ones."""
    def run(i, end, seconds):
        return (i, 1, end, None if seconds is None else '{"execution_duration": %s}' % seconds)

    at = dt.datetime(1969, 12, 31, 22)
    hour = dt.timedelta(hours=1)
    rows = [
        run(1, at + hour / 2, 600), run(2, at + hour / 2 + dt.timedelta(seconds=600), 600),  # one after the other
        run(3, at + 5 * hour, 4 * 3600 + 1800), run(3, at + 5 * hour, 4 * 3600 + 1800),
        run(4, at + 5 * hour + dt.timedelta(microseconds=1), 1),
        run(5, at, 0), run(6, at, -5), run(7, at, None), (8, 1, at, '{"execution_duration": 9'), run(9, at, '"x"'),
    ]
    df = spark.createDataFrame(rows, "run_id long, script_id long, finished_at timestamp_ntz, payload string")
    got = {r.hour_start: (r.peak_running, r.mean_running) for r in ops.cluster_load(df).collect()}
    assert list(map(len, got.values())) == [2] * 6
    assert {h: p for h, (p, _) in got.items()} == {at: 2, at + hour: 1, at + 2 * hour: 1, at + 3 * hour: 1, at + 4 * hour: 2, at + 5 * hour: 1}
    assert abs(sum(m for _, m in got.values()) * 3600 - (600 + 600 + 4 * 3600 + 1800 + 1)) < 1e-6
    assert got[at + 2 * hour] == (1, 1.0)
    assert ops.cluster_load(df.limit(0)).collect() == []


def test_failure_causes_by_hand(spark):
    day = dt.datetime(2026, 3, 1)
    # Made-up error messages.
    rows = [
        (1, "FAILED", day, 5, "\r\n \t\n  Table t12 lost 3.5 rows \nmore"), (1, "FAILED", None, None, "Table t7 lost 10.25 rows"),
        (2, "FAILED", day.replace(day=2), 7, "Table t7 lost 10.25 rows\r"), (2, "SUCCESS", day, 100, "Table t7 lost 1.1 rows"),
        (3, "FAILED", None, None, None), (4, "FAILED", day, 1, " \n"), (4, "failed", day, 1, "x"), (5, "FAILED", day, 2, "table T1"),
    ]
    df = spark.createDataFrame(rows, "script_id long, status string, execution_time timestamp_ntz, execution_duration long, error_message string")
    assert {tuple(r) for r in ops.failure_causes(df).collect()} == {
        ("Table t# lost #.# rows", 3, 2, 1, 12, day, day.replace(day=2)), ("", 2, 2, 2, 1, day, day), ("table T#", 1, 1, 1, 2, day, day)
    }


def test_failure_streaks(spark):
    t = [dt.datetime(2026, 3, day) for day in range(1, 6)]
    rows = [(1, "FAILED", t[0]), (1, "SUCCESS", t[1]), (1, "FAILED", t[2]), (1, "FAILED", t[3]), (1, "FAILED", None),
            (2, "FAILED", t[0]), (2, "success", t[1]), (3, "SUCCESS", None), (3, "FAILED", t[0]), (4, None, None)]
    past = spark.createDataFrame(rows, "script_id long, status string, execution_time timestamp_ntz")
    got = {r.script_id: (r.last_success, r.n_failures_since, r.last_failure) for r in ops.failure_streaks(past).collect()}
    assert got == {1: (t[1], 2, t[3]), 2: (None, 1, t[0]), 3: (None, 1, t[0]), 4: (None, 0, None)}
