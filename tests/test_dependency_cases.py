"""A hand-built catalog covering every readiness case, and brute-force checks of the graph jobs."""

import datetime as dt
import json
import os
import unicodedata
from collections import defaultdict, deque

import pytest
from pyspark.errors import PySparkException

from quarry import session
from quarry.operators import dependencies as dep
from quarry.operators import file_names, graph
from quarry.session import materialize
from quarry.sources.tables import SCRIPT_CATALOG_SCHEMA

CATALOG = [
    # script_id, status, dependencies, sql_dependencies
    (1, "SUCCESS", None, None),
    (2, "PENDING", "a.csv", "1"),
    (3, None, " a.csv , ,b.csv", "2"),
    (4, "FAILED", "", "3, 3"),
    (5, "PENDING", None, "2,4"),
    (6, "PENDING", "missing.csv", "1"),
    (7, "PENDING", None, "6"),
    (8, "PENDING", None, "2,9"),
    (9, "PENDING", None, "8"),
    (10, "PENDING", None, "2,99"),
    (11, "PENDING", None, None),
]
WAVES = {2: 0, 3: 1, 4: 2, 5: 3, 6: None, 7: None, 8: None, 9: None, 10: None, 11: 0}


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(i, f"s{i}", f"/sql/{i}.sql", d, s, st, None, None) for i, st, d, s in CATALOG]
    return spark.createDataFrame(rows, SCRIPT_CATALOG_SCHEMA)


@pytest.fixture(scope="module")
def history(spark):
    rows = [(1, "SUCCESS"), (1, "SUCCESS"), (1, "FAILED"), (4, "FAILED")]
    return spark.createDataFrame(rows, "script_id long, status string")


@pytest.fixture(scope="module")
def landing(spark):
    return spark.createDataFrame([("a.csv",), ("b.csv",), ("c.csv",)], "file_name string")


def test_ready_scripts(catalog, history, landing):
    assert sorted(r.script_id for r in dep.ready_scripts(catalog, history, landing).collect()) == [2, 11]


def test_downstream_of_script_two(catalog):
    rows = {r.script_id: list(r.downstream_scripts) for r in dep.downstream_scripts(catalog).collect()}
    assert rows[2] == [3, 5, 8, 10]
    assert rows[11] == []
    assert 1 not in rows


def test_graph_columns(catalog, history, landing):
    g = {r.script_id: r for r in dep.dependency_graph(catalog, history, landing).collect()}
    assert set(g) == set(range(2, 12))
    assert list(g[4].sql_deps) == [3] and g[4].file_deps_met
    assert not g[6].file_deps_met and g[6].sql_deps_met
    assert g[11].execution_ready and list(g[11].sql_deps) == []


def test_newly_ready_needs_success(spark, catalog, history, landing):
    ok = spark.createDataFrame([(2, "SUCCESS")], "script_id long, status string")
    failed = spark.createDataFrame([(2, "FAILED")], "script_id long, status string")
    assert [r.script_id for r in dep.newly_ready(catalog, history, landing, ok).collect()] == [3]
    assert dep.newly_ready(catalog, history, landing, failed).count() == 0


def test_waves(catalog, history, landing):
    got = {r.script_id: r.wave for r in graph.dependency_waves(catalog, history, landing).collect()}
    assert got == WAVES


def test_wave_zero_is_ready(catalog, history, landing):
    zero = {r.script_id for r in graph.dependency_waves(catalog, history, landing).where("wave = 0").collect()}
    assert zero == {r.script_id for r in dep.ready_scripts(catalog, history, landing).collect()}


def test_cycles(catalog):
    rows = sorted(tuple(r) for r in graph.dependency_cycles(catalog).collect())
    assert rows == [(8, 8, 2), (9, 8, 2)]


def test_self_listing_script_is_a_cycle(spark):
    rows = [(1, "a", "p", None, "1", None, None, None), (2, "b", "p", None, "1", None, None, None)]
    cat = spark.createDataFrame(rows, SCRIPT_CATALOG_SCHEMA)
    assert [tuple(r) for r in graph.dependency_cycles(cat).collect()] == [(1, 1, 1)]


def test_closure_from_root(catalog):
    got = {r.script_id: r.distance for r in graph.downstream_closure(catalog, (1,)).collect()}
    assert got == {2: 1, 6: 1, 3: 2, 5: 2, 7: 2, 8: 2, 10: 2, 4: 3, 9: 3}


def test_completion_check_counts(catalog, history, landing):
    r = dep.completion_check(catalog, history, landing).first()
    assert (r.all_complete, r.n_pending, r.n_ready, r.n_blocked) == (False, 10, 2, 8)


def test_bad_script_token_fails(spark):
    rows = [(1, "a", "p", None, "2, x", None, None, None)]
    cat = spark.createDataFrame(rows, SCRIPT_CATALOG_SCHEMA)
    with pytest.raises(PySparkException):
        dep.id_lists(cat).collect()


def test_name_list_strips_unicode_space(spark):
    # Made-up list text with tabs, newlines and no-break spaces around names.
    text = " a.csv\t,\n, b c.csv ,　,café.csv ,"
    rows = [(1, "a", "p", text, None, None, None, None), (2, "b", "p", None, "", None, None, None)]
    cat = spark.createDataFrame(rows, SCRIPT_CATALOG_SCHEMA)
    got = {r.script_id: list(r.file_names) for r in dep.name_lists(cat).collect()}
    assert got == {1: ["a.csv", "b c.csv", "café.csv"], 2: []}


# Brute force over a real catalog: plain Python over the collected edges.


def _python_graph(spark, root):
    cat = spark.read.parquet(os.path.join(root, "script_catalog.parquet"))
    hist = spark.read.parquet(os.path.join(root, "execution_history.parquet"))
    land = spark.read.parquet(os.path.join(root, "landing_files.parquet"))
    names = {r.file_name for r in land.collect()}
    done = {r.script_id for r in hist.where("status = 'SUCCESS'").collect()}
    rows = cat.collect()
    return rows, names, done


def _split(text):
    return [t.strip() for t in (text or "").split(",") if t.strip()]


@pytest.fixture(scope="module")
def real(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    t = {n: spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in ("script_catalog", "execution_history", "landing_files")}
    return t, _python_graph(spark, root)


def test_waves_match_brute_force(real):
    t, (rows, names, done) = real
    pending = {r.script_id: r for r in rows if r.execution_status != "SUCCESS"}
    ok_files = {i for i, r in pending.items() if all(n in names for n in _split(r.dependencies))}
    parents = {i: {int(x) for x in _split(r.sql_dependencies)} - done for i, r in pending.items()}
    memo = {}

    def wave(i, stack=()):
        if i in memo:
            return memo[i]
        if i not in ok_files or i in stack:
            return None
        ws = []
        for p in parents[i]:
            if p not in pending:
                memo[i] = None
                return None
            w = wave(p, stack + (i,))
            if w is None:
                memo[i] = None
                return None
            ws.append(w)
        memo[i] = 1 + max(ws) if ws else 0
        return memo[i]

    expected = {i: wave(i) for i in pending}
    got = {r.script_id: r.wave for r in graph.dependency_waves(t["script_catalog"], t["execution_history"], t["landing_files"]).collect()}
    assert got == expected


def _tarjan(nodes, succ):
    index, low, on, stack, out, counter = {}, {}, set(), [], [], [0]

    def visit(v):
        index[v] = low[v] = counter[0]
        counter[0] += 1
        stack.append(v)
        on.add(v)
        for w in succ[v]:
            if w not in index:
                visit(w)
                low[v] = min(low[v], low[w])
            elif w in on:
                low[v] = min(low[v], index[w])
        if low[v] == index[v]:
            comp = []
            while True:
                w = stack.pop()
                on.discard(w)
                comp.append(w)
                if w == v:
                    break
            out.append(comp)

    import sys

    sys.setrecursionlimit(100_000)
    for v in nodes:
        if v not in index:
            visit(v)
    return out


def test_cycles_match_tarjan(real):
    t, (rows, _names, _done) = real
    ids = {r.script_id for r in rows}
    succ = defaultdict(set)
    for r in rows:
        for x in _split(r.sql_dependencies):
            if int(x) in ids:
                succ[r.script_id].add(int(x))
    expected = set()
    for comp in _tarjan(sorted(ids), succ):
        if len(comp) > 1 or comp[0] in succ[comp[0]]:
            expected |= {(v, min(comp), len(comp)) for v in comp}
    got = {tuple(r) for r in graph.dependency_cycles(t["script_catalog"]).collect()}
    assert got == expected and expected


def test_closure_matches_bfs(real):
    t, (rows, _names, _done) = real
    ids = {r.script_id for r in rows}
    dependants = defaultdict(set)
    for r in rows:
        for x in _split(r.sql_dependencies):
            if int(x) in ids:
                dependants[int(x)].add(r.script_id)
    dist, queue = {1: 0}, deque([1])
    while queue:
        v = queue.popleft()
        for w in dependants[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    expected = {(1, v, d) for v, d in dist.items() if v != 1}
    got = {tuple(r) for r in graph.downstream_closure(t["script_catalog"], (1,)).collect()}
    assert got == expected


def _chains(df):
    """Each script's wave, and the chain that its next steps lead through."""
    rows = {r.script_id: r for r in df.collect()}
    out = {}
    for i, r in rows.items():
        path = [i]
        while rows[path[-1]].next_id is not None:
            path.append(rows[path[-1]].next_id)
        assert path[-1] == r.first_id
        out[i] = (r.wave, path)
    return out


def test_critical_paths_on_small_catalog(catalog, history, landing):
    got = _chains(graph.critical_paths(catalog, history, landing))
    assert got == {2: (0, [2]), 11: (0, [11]), 3: (1, [3, 2]), 4: (2, [4, 3, 2]), 5: (3, [5, 4, 3, 2])}


def test_critical_paths_match_a_walk(real):
    t, (rows, names, done) = real
    cat, hist, land = t["script_catalog"], t["execution_history"], t["landing_files"]
    waves = {r.script_id: r.wave for r in graph.dependency_waves(cat, hist, land).collect() if r.wave is not None}
    pending = {r.script_id: r for r in rows if r.execution_status != "SUCCESS"}
    step = {}
    for i in waves:
        parents = [int(x) for x in _split(pending[i].sql_dependencies) if int(x) not in done]
        if parents:
            step[i] = max(set(parents), key=lambda p: (waves[p], -p))
    expected = {}
    for i, w in waves.items():
        path = [i]
        while path[-1] in step:
            path.append(step[path[-1]])
        expected[i] = (w, path)
    got = _chains(graph.critical_paths(cat, hist, land))
    assert got == expected
    assert all(len(p) == w + 1 for w, p in got.values())


def _runnable(pending, names, done):
    """The pending scripts that can run eventually, by running whatever can run until nothing does."""
    ran, before = set(), -1
    while len(ran) != before:
        before = len(ran)
        for i, r in pending.items():
            if set(_split(r.dependencies)) <= names and {int(x) for x in _split(r.sql_dependencies)} <= done | ran:
                ran.add(i)
    return ran


def _obstacles_by_removal(rows, names, done):
    pending = {r.script_id: r for r in rows if r.execution_status != "SUCCESS"}
    direct = defaultdict(set)
    for i, r in pending.items():
        for name in set(_split(r.dependencies)) - names:
            direct["file", name].add(i)
        for dep_id in {int(x) for x in _split(r.sql_dependencies)} - done - set(pending):
            direct["script", str(dep_id)].add(i)
    base = _runnable(pending, names, done)
    out = set()
    for (kind, name), listed in direct.items():
        with_it = (names | {name}, done) if kind == "file" else (names, done | {int(name)})
        out.add((kind, name, len(listed), len(_runnable(pending, *with_it) - base)))
    return out


def test_obstacles_on_small_catalog(spark, catalog, history, landing):
    got = {tuple(r) for r in graph.obstacles(catalog, history, landing).collect()}
    # Script 7 waits behind 6; nothing frees the cycle of 8 and 9.
    assert got == {("file", "missing.csv", 1, 2), ("script", "99", 1, 1)}


def test_obstacles_match_removing_each(real):
    t, (rows, names, done) = real
    got = [tuple(r) for r in graph.obstacles(t["script_catalog"], t["execution_history"], t["landing_files"]).collect()]
    expected = _obstacles_by_removal(rows, names, done)
    assert len(got) == len(expected) and set(got) == expected
    assert any(freed > direct for *_, direct, freed in got)


def test_rerun_plan_on_small_catalog(spark, catalog):
    day = dt.datetime(2026, 3, 1)
    listing = [("a.csv", day.replace(day=5)), ("b.csv", day.replace(day=5)), ("c.csv", day.replace(day=5)), ("missing.csv", day)]
    land = spark.createDataFrame(listing, "file_name string, modified_at timestamp_ntz")
    records = [(1, day, '["a.csv", "b.csv", "missing.csv"]'), (2, day.replace(day=5), '["b.csv"]'), (3, day, None)]
    ledger_rows = spark.createDataFrame(records, "ledger_id long, recorded_at timestamp_ntz, file_names string")
    got = {r.script_id: (list(r.changed_files), r.rerun_wave) for r in graph.rerun_plan(catalog, land, ledger_rows).collect()}
    assert got == {
        2: (["a.csv"], 0), 3: (["a.csv"], 1), 4: ([], 2), 5: ([], 3), 8: ([], None), 9: ([], None), 10: ([], 1)
    }


def test_large_tables_are_not_broadcast(spark, tmp_path, monkeypatch):
    """A million ids are a small file, but a large broadcast."""
    monkeypatch.setattr(session, "BROADCAST_ROWS", 3)
    nodes = materialize(spark.range(8).withColumnRenamed("id", "node"), str(tmp_path / "nodes"))
    edges = materialize(spark.range(4, 8).selectExpr("id AS child", "id - 4 AS parent"), str(tmp_path / "edges"))
    joins = []

    def kept(df, path):
        joins.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, path)

    monkeypatch.setattr(graph, "materialize", kept)
    waves = graph.release_in_waves(nodes, edges, str(tmp_path / "rounds"))
    assert {(r.node, r.wave) for r in waves.collect()} == {(i, i // 4) for i in range(8)}
    assert "Broadcast" not in joins[0]
    assert all("SortMergeJoin" in plan for plan in joins[:2])


def test_rerun_plan_matches_a_walk(spark, real, data_root):
    t, (rows, _names, _done) = real
    processed = spark.read.parquet(os.path.join(data_root, "sf0.01", "processed_files.parquet"))
    recorded = {}
    for r in processed.collect():
        for name in json.loads(r.file_names or "[]"):
            recorded[name] = max(recorded.get(name, r.recorded_at), r.recorded_at)
    changed = {r.file_name for r in t["landing_files"].collect() if r.file_name in recorded and r.modified_at > recorded[r.file_name]}
    own = {r.script_id: sorted(set(_split(r.dependencies)) & changed) for r in rows}
    parents = {r.script_id: {int(x) for x in _split(r.sql_dependencies)} for r in rows}
    affected = {i for i, files in own.items() if files}
    while more := {i for i in parents if i not in affected and parents[i] & affected}:
        affected |= more
    wave = {}
    while free := {i for i in affected - set(wave) if parents[i] & affected <= set(wave)}:
        wave |= {i: max((wave[p] + 1 for p in parents[i] & affected), default=0) for i in free}
    got = {r.script_id: (list(r.changed_files), r.rerun_wave) for r in graph.rerun_plan(t["script_catalog"], t["landing_files"], processed).collect()}
    assert got == {i: (own[i], wave.get(i)) for i in affected} and affected


def test_rounds_shrink_along_a_chain(spark, tmp_path):
    nodes = spark.range(12).withColumnRenamed("id", "node")
    edges = spark.range(1, 12).selectExpr("id AS child", "id - 1 AS parent")
    waves = graph.release_in_waves(nodes, edges, str(tmp_path / "rounds"))
    assert {(r.node, r.wave) for r in waves.collect()} == {(i, i) for i in range(12)}
    sizes = {r.wave: r["count"] for r in spark.read.parquet(str(tmp_path / "rounds")).groupBy("wave").count().collect()}
    assert sizes == {0: 12, **{i: 12 - i for i in range(1, 12)}}


def test_nothing_pending(spark):
    rows = [(1, "a", "p", None, None, "SUCCESS", None, None), (2, "b", "p", None, "1", "SUCCESS", None, None)]
    cat = spark.createDataFrame(rows, SCRIPT_CATALOG_SCHEMA)
    hist = spark.createDataFrame([(1, "SUCCESS")], "script_id long, status string")
    land = spark.createDataFrame([("a.csv",)], "file_name string")
    assert graph.dependency_waves(cat, hist, land).count() == 0
    assert graph.critical_paths(cat, hist, land).count() == 0
    assert graph.dependency_cycles(cat).count() == 0
    assert [tuple(r) for r in dep.completion_check(cat, hist, land).collect()] == [(True, 0, 0, 0)]
    lists = {r.list_name: list(r.script_ids) for r in dep.script_id_lists(cat, hist, land).collect()}
    assert lists == {"all_scripts": [], "ready_scripts": []}
    assert graph.downstream_closure(cat, (99,)).count() == 0
    assert [tuple(r) for r in graph.downstream_closure(cat, (1,)).collect()] == [(1, 2, 1)]


def test_closure_from_a_root_outside_the_catalog(catalog):
    assert [tuple(r) for r in graph.downstream_closure(catalog, (99,)).collect()] == [(99, 10, 1)]


def test_landing_file_staleness(spark):
    day = dt.datetime(2026, 3, 1)
    rows = [
        (1, "a", "p", "old.csv", None, "SUCCESS", None, None),
        (2, "b", "p", "old.csv, new.csv", None, "PENDING", None, None),
        (3, "c", "p", "fresh.csv", None, "PENDING", None, None),
        (4, "d", "p", "never.csv", None, "PENDING", None, None),
    ]
    cat = spark.createDataFrame(rows, SCRIPT_CATALOG_SCHEMA)
    hist = spark.createDataFrame(
        [(1, "SUCCESS", day.replace(day=5)), (2, "SUCCESS", day.replace(day=6)), (3, "SUCCESS", day.replace(day=2)), (4, "FAILED", day)],
        "script_id long, status string, execution_time timestamp_ntz",
    )
    land = spark.createDataFrame(
        [("old.csv", day.replace(day=3)), ("new.csv", day.replace(day=9)), ("fresh.csv", day.replace(day=4)), ("never.csv", day)],
        "file_name string, modified_at timestamp_ntz",
    )
    got = [(r.file_name, r.n_pending_readers, r.oldest_reader_success) for r in dep.landing_file_staleness(cat, hist, land).collect()]
    assert got == [("old.csv", 1, day.replace(day=5))]


def test_premature_runs(spark, catalog):
    at, hour = dt.datetime(2026, 3, 1), dt.timedelta(hours=1)
    good = '{"state": {"life_cycle_state": "TERMINATED", "result_state": "SUCCESS"}, "execution_duration": 3600}'
    rows = [
        (1, 2, at + hour, good),  # script 1 succeeded at an unknown time
        (2, 3, at + 2 * hour, good),  # starts the instant script 2 ends
        (3, 3, at + 1.5 * hour, good), (3, 3, at + 1.5 * hour, good),  # starts half an hour before that
        (4, 4, at + 3 * hour, None), (5, 5, at + hour, "{"), (6, 10, at + hour, None), (7, 77, at, None),
    ]
    results = spark.createDataFrame(rows, "run_id long, script_id long, finished_at timestamp_ntz, payload string")
    past = spark.createDataFrame([(1, "SUCCESS", None), (4, "FAILED", at)], "script_id long, status string, execution_time timestamp_ntz")
    got = {r.run_id: (r.started_at, list(r.unmet_scripts), r.succeeded) for r in dep.premature_runs(catalog, past, results).collect()}
    assert got == {3: (at + hour / 2, [2], True), 5: (at + hour, [4], False), 6: (at + hour, [99], False)}


def _forecast_by_walking(rows, names, done, lasting, usual):
    """finish_forecast by repeated sweeps; the slack comes from the longest way through each script."""
    pending = {r.script_id: r for r in rows if r.execution_status != "SUCCESS"}
    unmet = {i: {int(x) for x in _split(r.sql_dependencies)} - done for i, r in pending.items()}
    able = {i for i, r in pending.items() if set(_split(r.dependencies)) <= names}
    start = {}
    while free := {i for i in able - set(start) if unmet[i] <= set(start)}:
        start |= {i: max((start[p] + lasting.get(p, usual) for p in unmet[i]), default=0) for i in free}
    children = defaultdict(set)
    for i in start:
        for p in unmet[i]:
            children[p].add(i)
    after = {}
    while free := {i for i in set(start) - set(after) if children[i] <= set(after)}:
        after |= {i: max((after[c] + lasting.get(c, usual) for c in children[i]), default=0) for i in free}
    finish = {i: start[i] + lasting.get(i, usual) for i in start}
    end = max(finish.values(), default=0)
    return {(i, finish[i] - start[i], start[i], finish[i], end - finish[i] - after[i]) for i in start}


def _payload(seconds, result="SUCCESS"):
    return json.dumps({"state": {"life_cycle_state": "TERMINATED", "result_state": result}, "execution_duration": seconds})


def test_finish_forecast_on_small_catalog(spark, catalog, history, landing):
    day = dt.datetime(2026, 3, 1)
    runs = [
        (1, 2, day, _payload(50)), (2, 2, day.replace(day=2), _payload(10)), (2, 2, day.replace(day=2), _payload(10)),
        (3, 2, day.replace(day=3), _payload(99, "FAILED")), (4, 2, day.replace(day=4), _payload(0)), (5, 2, day.replace(day=5), None),
        (6, 11, day, _payload(200)), (7, 77, day, _payload(91)),
    ]
    results = spark.createDataFrame(runs, "run_id long, script_id long, finished_at timestamp_ntz, payload string")
    got = {tuple(r) for r in graph.finish_forecast(catalog, history, landing, results).collect()}
    # Scripts 3, 4 and 5 take the mean of 10, 200 and 91 seconds, rounded down.
    assert got == {(2, 10, 0, 10, 0), (3, 100, 10, 110, 0), (4, 100, 110, 210, 0), (5, 100, 210, 310, 0), (11, 200, 0, 200, 110)}


def test_finish_forecast_without_runs(spark, catalog, history, landing):
    results = spark.createDataFrame([], "run_id long, script_id long, finished_at timestamp_ntz, payload string")
    got = {tuple(r) for r in graph.finish_forecast(catalog, history, landing, results).collect()}
    assert got == {(i, 0, 0, 0, 0) for i in (2, 3, 4, 5, 11)}


def test_finish_forecast_matches_a_walk(spark, real, data_root):
    t, (rows, names, done) = real
    results = spark.read.parquet(os.path.join(data_root, "sf0.01", "run_results.parquet"))
    latest = {}
    for r in results.collect():
        try:
            record = json.loads(r.payload or "null") or {}
        except ValueError:
            continue
        state, seconds = record.get("state") or {}, int(record.get("execution_duration") or 0)
        if state.get("life_cycle_state") == "TERMINATED" and state.get("result_state") == "SUCCESS" and seconds > 0:
            latest[r.script_id] = max(latest.get(r.script_id, (dt.datetime.min, 0, 0)), (r.finished_at, r.run_id, seconds))
    lasting = {i: seconds for i, (*_, seconds) in latest.items()}
    expected = _forecast_by_walking(rows, names, done, lasting, sum(lasting.values()) // len(lasting))
    got = {tuple(r) for r in graph.finish_forecast(t["script_catalog"], t["execution_history"], t["landing_files"], results).collect()}
    assert got == expected and any(slack > 0 for *_, slack in got) and any(start > 0 for _, _, start, *_ in got)


def test_feed_impact_counts_cycles_once(catalog):
    got = {r.file_name: (r.n_direct, r.n_all) for r in graph.feed_impact(catalog).collect()}
    # Script 2 lists a.csv; 3, 5, 8 and 10 follow it, 4 follows 3, and 8 and 9 list each other.
    assert got == {"a.csv": (2, 7), "b.csv": (1, 3), "missing.csv": (1, 2)}


def test_feed_impact_of_a_widely_used_file(spark):
    n = 20000
    scripts = spark.range(n).selectExpr(
        "id AS script_id", "IF(id = 0, 'root.csv', NULL) AS dependencies", "IF(id = 0, NULL, string((id - 1) div 200)) AS sql_dependencies"
    )
    row = graph.feed_impact(scripts).first()
    assert row.n_direct == 1 and abs(row.n_all - n) < n / 10


def test_feed_impact_rewrites_no_complete_script(spark, monkeypatch):
    n, written = 6, []

    def record(df, path):
        table = materialize(df, path)
        written.append(table.count())
        return table

    monkeypatch.setattr(graph, "materialize", record)
    chain = spark.range(n).selectExpr(
        "id AS script_id", "IF(id = 0, 'root.csv', NULL) AS dependencies", "string(id - 1) AS sql_dependencies"
    )
    row = graph.feed_impact(chain).first()
    assert (row.n_direct, row.n_all) == (1, n)
    assert sum(written) <= (n - 1) + n * (n + 1) // 2  # the edges, then one script less in every round


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _repairs_by_comparing(missing, files):
    def fold(name):
        return unicodedata.normalize("NFC", name).lower()

    def digits(name):
        return [c for c in name if c in "0123456789"]

    found = set()
    for name in missing:
        near = [(_edits(fold(name), fold(f)), f) for f in files if digits(f) == digits(name)]
        smallest = min(near, default=(3, ""))[0]
        found |= {(name, f, d) for d, f in near if d == smallest <= 2}
    return found


def test_file_name_repairs_match_comparing_all(spark):
    # Made-up names with typos, other accents, other days and characters beyond 16 bits.
    files = ["sales_01.csv", "sales_02.csv", "Sales-01.csv", "cafe\u0301.csv", "stores.csv", "store.csv", "a", "", "\U0001f4c8x.csv", "a1b.csv"]
    missing = ["SALES_01.CSV", "sale_01.csv", "sales_03.csv", "caf\u00e9.csv", "storse.csv", "stor.csv", "b", "abc", "xy.csv", "\U0001f4c9x.csv", "ab1.csv"]
    rows = [(1, "a", "p", ",".join(missing[:6] + ["a"]), None, None, None, None), (2, "b", "p", ",".join(missing[5:]), None, "FAILED", None, None),
            (3, "c", "p", "stores.cs", None, "SUCCESS", None, None)]
    cat = spark.createDataFrame(rows, SCRIPT_CATALOG_SCHEMA)
    land = spark.createDataFrame([(f,) for f in files], "file_name string")
    got = [tuple(r) for r in file_names.file_name_repairs(cat, land).collect()]
    expected = _repairs_by_comparing(missing, files)
    assert set(got) == expected and len(got) == len(expected)
    assert ("caf\u00e9.csv", "cafe\u0301.csv", 0) in expected and ("ab1.csv", "a1b.csv", 2) in expected


def test_file_name_repairs_on_tables(spark, data_root):
    for scale in ("sf0.01", "odd"):
        cat, land = (spark.read.parquet(os.path.join(data_root, scale, f"{n}.parquet")) for n in ("script_catalog", "landing_files"))
        files = {r.file_name for r in land.collect() if r.file_name is not None}
        missing = {n for r in cat.collect() if r.execution_status != "SUCCESS" for n in _split(r.dependencies)} - files
        got = {tuple(r) for r in file_names.file_name_repairs(cat, land).collect()}
        assert got == _repairs_by_comparing(missing, files)


def test_what_blocks_scripts(catalog, history, landing):
    got = {r.script_id: (list(r.missing_files), list(r.unmet_scripts)) for r in dep.blocked_scripts(catalog, history, landing).collect()}
    assert got == {
        3: ([], [2]), 4: ([], [3]), 5: ([], [2, 4]), 6: (["missing.csv"], []), 7: ([], [6]), 8: ([], [2, 9]), 9: ([], [8]), 10: ([], [2, 99])
    }
    assert [tuple(r) for r in dep.missing_files(catalog, landing).collect()] == [("missing.csv", 1)]
    assert [tuple(r) for r in dep.unknown_dependencies(catalog).collect()] == [(10, 99)]


def test_catalog_and_history_disagree(spark, catalog):
    past = spark.createDataFrame([(2, "SUCCESS"), (2, "FAILED"), (1, "success"), (77, "SUCCESS")], "script_id long, status string")
    got = {tuple(r) for r in dep.catalog_history_disagreement(catalog, past).collect()}
    assert got == {(1, "SUCCESS", True, False), (2, "PENDING", False, True)}
