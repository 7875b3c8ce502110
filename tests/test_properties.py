"""Properties: order operators agree with pandas on random frames; graph laws hold."""

import os

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import dependencies as dep
from quarry.operators import graph
from quarry.operators import orders as ops
from quarry.operators import profiling as prof
from quarry.operators.quantiles import quantiles_by

SCHEMA = "shop_id long, user_id long, order_amount long"

small_ints = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
user_ids = st.one_of(st.none(), st.sampled_from([1, 2, 607, 9]))
shop_ids = st.one_of(st.none(), st.sampled_from([1, 2, 42, 78]))
amounts = st.one_of(st.none(), st.integers(min_value=0, max_value=50))
rows = st.lists(st.tuples(shop_ids, user_ids, amounts), min_size=0, max_size=40)


def _pdf(data):
    return pd.DataFrame(data, columns=["shop_id", "user_id", "order_amount"], dtype="Int64")


def _cleaned(pdf):
    return pdf[(pdf.user_id != 607).fillna(True) & (pdf.shop_id != 78).fillna(True)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_order_statistics_match_pandas(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    pdf = _pdf(data)
    clean = _cleaned(pdf)
    assert ops.exclude_keys(df).count() == len(clean)
    assert prof.duplicate_rows(df).count() == int(pdf.duplicated().sum())
    report = {r.segment: r for r in ops.aov_report(df).collect()}
    for seg, frame in (("raw", pdf), ("cleaned", clean)):
        r = report[seg]
        assert r.n_orders == len(frame)
        assert r.n_shops == frame.shop_id.nunique()
        amounts_ = frame.order_amount.dropna().astype(float)
        if len(frame) == 0:
            assert r.naive_aov is None
        else:
            assert r.naive_aov == pytest.approx(amounts_.sum() / len(frame))
        if len(amounts_) == 0:
            assert r.mean_aov is None and r.median_aov is None
        else:
            assert r.mean_aov == pytest.approx(amounts_.mean())
            assert r.median_aov == pytest.approx(amounts_.median())
    by_shop = {r.shop_id: r.mean_amount for r in ops.aov_by_shop(df).collect()}
    want = pdf.dropna(subset=["shop_id"]).groupby("shop_id").order_amount.mean()
    assert set(by_shop) == set(int(k) for k in want.index)
    for k, v in want.items():
        assert (by_shop[int(k)] is None) if pd.isna(v) else by_shop[int(k)] == pytest.approx(float(v))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-5, max_value=100), min_size=1, max_size=30))
def test_describe_matches_pandas(spark, values):
    df = spark.createDataFrame([(1, 1, v) for v in values], SCHEMA)
    d = prof.describe(df, ["order_amount"]).first()
    s = pd.Series(values, dtype=float).describe()
    assert d.n == s["count"]
    for got, key in ((d.mean, "mean"), (d.min, "min"), (d.q25, "25%"), (d.q50, "50%"), (d.q75, "75%"), (d.max, "max")):
        assert got == pytest.approx(s[key])
    if len(values) > 1:
        assert d.std == pytest.approx(s["std"])
    else:
        assert d.std is None


def test_partitioning_does_not_change_results(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))
    a = sorted(tuple(r) for r in ops.aov_report(df).collect())
    b = sorted(tuple(r) for r in ops.aov_report(df.repartition(13, "user_id")).collect())
    assert a == b


@pytest.fixture(scope="module")
def tables(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    return {n: spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in ("script_catalog", "execution_history", "landing_files")}


@pytest.fixture(scope="module")
def waves(tables):
    return {r.script_id: r.wave for r in graph.dependency_waves(tables["script_catalog"], tables["execution_history"], tables["landing_files"]).collect()}


def test_unmet_edges_into_a_wave_come_from_lower_waves(tables, waves):
    pending = dep.pending_scripts(tables["script_catalog"])
    edges = dep.unmet_script_edges(pending, tables["execution_history"]).collect()
    for e in edges:
        if waves.get(e.script_id) is not None:
            assert waves.get(e.dep_id) is not None and waves[e.dep_id] < waves[e.script_id]


def test_wave_one_is_what_wave_zero_frees(spark, tables, waves):
    zero = [(i, "SUCCESS") for i, w in waves.items() if w == 0]
    completions = spark.createDataFrame(zero, "script_id long, status string")
    freed = {r.script_id for r in dep.newly_ready(tables["script_catalog"], tables["execution_history"], tables["landing_files"], completions).collect()}
    assert freed == {i for i, w in waves.items() if w == 1}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.one_of(st.none(), st.integers(-9, 9))), max_size=50))
def test_quantiles_by_key_equal_percentile(spark, data):
    df = spark.createDataFrame(data, "g long, x long")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in quantiles_by(df, ["g"], "x", probs).collect()}
    want = {
        r.g: (list(r.q) if r.q is not None else [None] * len(probs))
        for r in df.where("g IS NOT NULL").groupBy("g").agg(F.percentile("x", probs).alias("q")).collect()
    }
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g]) if want[g][0] is not None else got[g] == want[g]


def test_quantiles_of_a_hot_key_with_many_distinct_values(spark):
    n = 1_200_001
    hot = spark.range(n).select(F.lit(1).alias("g"), (F.col("id") * 7 % n).alias("x"))
    df = hot.unionByName(spark.createDataFrame([(2, 5), (2, 8)], "g int, x long"))
    got = {r.g: (r.q0, r.q1) for r in quantiles_by(df, ["g"], "x", (0.25, 0.5)).collect()}
    assert got == {1: (300_000.0, 600_000.0), 2: (5.75, 6.5)}


def test_describe_equals_percentile_per_column(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))
    for r in prof.describe(df).collect():
        want = df.agg(F.percentile(r.column_name, [0.25, 0.5, 0.75])).first()[0]
        assert [r.q25, r.q50, r.q75] == pytest.approx(want)


def test_graph_results_ignore_input_partitioning(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    cat = spark.read.parquet(os.path.join(root, "script_catalog.parquet"))
    hist = spark.read.parquet(os.path.join(root, "execution_history.parquet"))
    land = spark.read.parquet(os.path.join(root, "landing_files.parquet"))
    a = sorted(tuple(r) for r in graph.dependency_waves(cat, hist, land).collect())
    b = sorted(
        tuple(r)
        for r in graph.dependency_waves(cat.repartition(5, "script_name"), hist.repartition(3), land.repartition(2)).collect()
    )
    assert a == b
    assert sorted(tuple(r) for r in graph.dependency_cycles(cat).collect()) == sorted(
        tuple(r) for r in graph.dependency_cycles(cat.repartition(4)).collect()
    )
