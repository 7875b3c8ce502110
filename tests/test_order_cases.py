"""Small hand-built order tables with NULLs and copies, checked against known answers."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import orders as ops
from quarry.operators import profiling as prof

SCHEMA = "shop_id long, user_id long, order_amount long"
ROWS = [
    (1, 1, 10),
    (1, 1, 10),
    (1, 1, 10),
    (1, None, 20),
    (1, None, 20),
    (None, 2, 30),
    (2, 3, None),
    (78, 4, 900),
    (42, 607, 5000),
    (5, 607, 40),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_duplicates_give_n_minus_one_rows(small):
    assert small.transform(prof.duplicate_rows).count() == 3


def test_exclusions_keep_null_keys(small):
    kept = ops.exclude_keys(small)
    assert kept.count() == 7
    stats = kept.agg(F.avg("order_amount"), F.median("order_amount")).first()
    assert stats[0] == pytest.approx(16.6667, abs=1e-4)
    assert stats[1] == 15


def test_naive_aov_divides_by_all_rows(small):
    assert ops.naive_aov(small).first()["naive_aov"] == pytest.approx(604.0)


def test_naive_aov_of_empty_table_is_null(spark):
    assert ops.naive_aov(spark.createDataFrame([], SCHEMA)).first()["naive_aov"] is None


def test_profile_counts(small):
    rows = {r["column_name"]: r for r in prof.column_profile(small).collect()}
    assert [rows[c]["non_null"] for c in ("shop_id", "user_id", "order_amount")] == [9, 8, 9]
    assert {r["n_rows"] for r in rows.values()} == {10}
    assert rows["shop_id"]["data_type"] == "bigint"


def test_spend_of_all_null_buyer_is_zero(spark):
    df = spark.createDataFrame([(2, 3, None), (2, 3, None), (2, None, 5)], SCHEMA)
    rows = ops.spend_by_user(df, 2).collect()
    assert [(r.user_id, r.total_spend, r.n_orders) for r in rows] == [(3, 0, 2)]


def test_aov_report_segments(small):
    rows = {r.segment: r for r in ops.aov_report(small).collect()}
    assert rows["raw"].n_orders == 10 and rows["cleaned"].n_orders == 7
    assert rows["raw"].n_shops == 5
    assert rows["cleaned"].median_aov == 15
    assert rows["raw"].naive_aov == pytest.approx(604.0)


def test_quartiles_interpolate_like_pandas(spark):
    df = spark.createDataFrame([(1, 1, v) for v in (1, 2, 3, 10)], SCHEMA)
    d = prof.describe(df, ["order_amount"]).first()
    assert (d.q25, d.q50, d.q75) == (1.75, 2.5, 4.75)
    assert d.std == pytest.approx(4.0825, abs=1e-4)


def test_box_stats_hold_whisker_at_q3(spark):
    df = spark.createDataFrame([(1, 1, v) for v in (1, 2, 3, 10)], SCHEMA)
    b = {r.segment: r for r in prof.box_stats_segments(df).collect()}["raw"]
    assert (b.lower_fence, b.upper_fence) == (-2.75, 9.25)
    assert (b.lower_whisker, b.upper_whisker) == (1.0, 4.75)
    assert b.n_outliers == 1
    out = prof.box_outliers_segments(df).collect()
    assert sorted((r.segment, r.order_amount) for r in out) == [("cleaned", 10), ("raw", 10)]


def test_empty_cleaned_segment_still_reported(spark):
    df = spark.createDataFrame([(78, 1, 5), (78, 2, 6)], SCHEMA)
    b = {r.segment: r for r in prof.box_stats_segments(df).collect()}
    assert b["cleaned"].q1 is None and b["cleaned"].n_outliers == 0


def test_replicate_spreads_hot_rows(spark):
    df = spark.createDataFrame([(1, 10_000), (2, 1)], "k long, n long")
    out = prof.replicate(df, F.col("n"), chunk=1000)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {1: 10_000, 2: 1}


def test_duplicates_of_a_hot_row(spark):
    df = spark.createDataFrame([(7, 7, 7)] * 5000 + [(1, 1, 1)], SCHEMA)
    assert prof.duplicate_rows(df).count() == 4999


def test_top_orders_rank_nulls_last(spark):
    rows = [(78, 1, None), (78, 2, 5), (78, 3, 9), (42, 4, 1)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("order_id", F.col("user_id"))
    out = ops.top_orders(df, shops=(78,), k=2).orderBy("rank").collect()
    assert [(r["rank"], r.order_amount) for r in out] == [(1, 9), (2, 5)]


def test_shops_by_mean_positions_are_ordered(spark):
    rows = [(s, 1, a) for s, a in [(1, 10), (2, 30), (3, 20), (4, None), (5, 30)]]
    out = ops.shops_by_mean(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
    assert [(r.position, r.shop_id) for r in out] == [(1, 2), (2, 5), (3, 3), (4, 1), (5, 4)]


def test_head_rows_breaks_ties_on_other_columns(spark):
    rows = [(2, 9, 1, 3), (1, 5, 1, 2), (1, 4, 1, 1), (None, 1, 1, 1)]
    df = spark.createDataFrame(rows, "order_id long, shop_id long, user_id long, order_amount long")
    out = ops.head_rows(df, n=3).collect()
    assert [(r.position, r.order_id, r.shop_id) for r in out] == [(1, 1, 4), (2, 1, 5), (3, 2, 9)]


def test_approx_median_within_rank_bounds(spark, data_root):
    import os

    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))
    approx = ops.approx_median_order_value(df).where("segment = 'raw'").first().approx_median
    values = sorted(r.order_amount for r in df.select("order_amount").collect() if r.order_amount is not None)
    n = len(values)
    below = sum(v < approx for v in values)
    at_or_below = sum(v <= approx for v in values)
    assert approx in values
    assert below <= n / 2 + 0.001 * n and at_or_below >= n / 2 - 0.001 * n


def test_approx_distinct_within_five_percent(spark, data_root):
    import os

    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "shop_orders.parquet"))
    approx = {r.shop_id: r.approx_users for r in ops.approx_distinct_users(df).collect()}
    exact = {
        r.shop_id: r.n
        for r in df.where("shop_id IS NOT NULL").groupBy("shop_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    exact[None] = df.agg(F.count_distinct("user_id")).first()[0]
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_approximate_describe_stays_close(spark, data_root):
    import os

    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "shop_orders.parquet"))
    exact = {r.column_name: r for r in prof.describe(df).collect()}
    approx = {r.column_name: r for r in prof.describe(df, accuracy=10000).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a.n, a.min, a.max) == (e.n, e.min, e.max)
        spread = e.max - e.min
        for q in ("q25", "q50", "q75"):
            assert abs(getattr(a, q) - getattr(e, q)) <= 0.01 * spread + 1


def test_payment_methods_fold_case_spaces_and_accents(spark):
    rows = [(1, 1, 10, "credit_card"), (1, 1, 20, "Credit_Card"), (1, 1, None, "crédit"), (1, 1, 5, "credit"),
            (1, 1, 5, " cash"), (1, 1, 5, None)]
    df = spark.createDataFrame(rows, "shop_id long, user_id long, order_amount long, payment_method string")
    got = {r.payment_method: (r.n_orders, r.total_amount) for r in ops.payment_method_mix(df).collect()}
    assert got == {"credit_card": (2, 30), "credit": (2, 5), "cash": (1, 5), None: (1, 5)}
    shares = ops.payment_method_mix(df).agg(F.sum("order_share"), F.sum("amount_share")).first()
    assert shares[0] == pytest.approx(1.0) and shares[1] == pytest.approx(1.0)


def test_exclusion_by_key_table_keeps_null_keys(spark, small):
    shops = spark.createDataFrame([(78,), (78,), (None,)], "shop_id long")
    kept = ops.exclude_key_table(small, shops, "shop_id")
    assert kept.count() == 9
    assert kept.where("shop_id IS NULL").count() == 1


def test_approx_quartiles_within_rank_bounds(spark, data_root):
    import os
    from collections import defaultdict

    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "shop_orders.parquet"))
    values = defaultdict(list)
    for r in df.where("shop_id IS NOT NULL").select("shop_id", "order_amount").collect():
        if r.order_amount is not None:
            values[r.shop_id].append(r.order_amount)
    rows = {r.shop_id: r for r in ops.approx_quartiles_by_shop(df).collect()}
    assert set(rows) == {r.shop_id for r in df.where("shop_id IS NOT NULL").select("shop_id").distinct().collect()}
    for shop, r in rows.items():
        vs = values.get(shop, [])
        assert r.n == len(vs)
        if not vs:
            assert r.q1 is None and r.q2 is None and r.q3 is None
            continue
        n = len(vs)
        assert r.q1 <= r.q2 <= r.q3
        for p, q in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert q in vs
            assert sum(v < q for v in vs) <= p * n + 0.001 * n
            assert sum(v <= q for v in vs) >= p * n - 0.001 * n


def test_weekly_change_adds_up_to_the_change_of_the_mean(spark):
    rows = [(1, 10, "2026-03-02"), (1, 20, "2026-03-08"), (2, 100, "2026-03-04"), (None, 5, "2026-03-03"),
            (1, 40, "2026-03-09"), (3, 70, "2026-03-10"), (3, 70, "2026-03-10"), (2, None, "2026-03-10"),
            (1, 9, "2026-03-25")]
    df = spark.createDataFrame(rows, "shop_id long, order_amount long, day string")
    df = df.withColumn("created_at", F.col("day").cast("timestamp_ntz"))
    got = {r.shop_id: r for r in ops.aov_change(df).collect()}
    assert set(got) == {1, 2, 3, None} and {str(r.week_start) for r in got.values()} == {"2026-03-09"}
    assert (got[1].n_orders, got[1].n_before) == (1, 2) and (got[2].n_orders, got[2].n_before) == (0, 1)
    assert got[1].value_effect == pytest.approx((40 - 15) / 3)
    assert got[2].value_effect == got[3].value_effect == 0
    assert sum(r.mix_effect + r.value_effect for r in got.values()) == pytest.approx(180 / 3 - 135 / 4)


@pytest.fixture(scope="module")
def inflated(spark):
    # Made-up orders: ten even shops, one with a bulk buyer, one that is dear throughout, one with a single buyer.
    rows = [(shop, user, 100 + shop) for shop in range(1, 11) for user in range(1, 6)]
    rows += [(20, user, 100) for user in range(1, 6)] + [(20, 99, 90000), (20, 99, 90000), (20, None, 110), (20, 5, None)]
    rows += [(30, user, 50000) for user in range(1, 6)] + [(40, 7, 80000)]
    return spark.createDataFrame(rows + [(1, 99, 100), (None, 99, 7), (None, None, 7)], SCHEMA)


def test_culprits_are_buyers_or_whole_shops(inflated):
    got = sorted(tuple(r) for r in ops.find_culprits(inflated).collect())
    assert got == [("shop", 30, None, 5, 250000), ("shop", 40, None, 1, 80000), ("user", 20, 99, 2, 180000)]


def test_orders_without_culprits(inflated):
    left = ops.without_culprits(inflated, ops.find_culprits(inflated))
    assert left.columns == inflated.columns
    assert left.where("user_id = 99 OR shop_id IN (30, 40)").count() == 0
    assert left.count() == 50 + 7 + 1
    report = {r.segment: r for r in ops.compare_order_values(inflated, left).collect()}
    assert report["raw"].n_amounts == 50 + 8 + 6 + 3 and report["cleaned"].n_amounts == 57
    assert report["cleaned"].median_amount == 105 and report["cleaned"].mean_amount < 106 < report["raw"].mean_amount


def test_no_culprits_in_an_empty_table(spark):
    assert ops.find_culprits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mean_order_value(small):
    got = {r.segment: (r.mean_amount, r.n_amounts) for r in ops.mean_order_value(small).collect()}
    assert got == {"raw": (pytest.approx(6040 / 9), 9), "cleaned": (pytest.approx(100 / 6), 6)}


def test_outlier_shops(inflated):
    got = {r.shop_id: (r.lower_fence, r.upper_fence) for r in ops.outlier_shops(inflated).collect()}
    assert got == {shop: (95, 119) for shop in (20, 30, 40)}


def test_heavy_buyers_and_outliers_of_a_shop(spark):
    df = spark.createDataFrame([(1, user, 10) for user in range(1, 7)] + [(1, 7, 500), (1, 7, 500), (2, 8, 9), (None, 9, 9)], SCHEMA)
    assert [tuple(r) for r in ops.heavy_buyers(df).collect()] == [(1, 7, 1000, 10.0)]
    assert [tuple(r) for r in prof.box_outliers_by(df, "shop_id", "order_amount").collect()] == [(1, 7, 500, -173.75, 316.25)] * 2


def test_influence_of_shops_and_buyers(spark):
    rows = [(1, 1, 10, 1), (1, 2, 30, 3), (2, 1, 100, None), (None, None, 60, 2), (2, 3, None, 5)]
    df = spark.createDataFrame(rows, SCHEMA + ", total_items long")
    got = {(r.kind, r.id): tuple(r)[2:] for r in ops.aov_influence(df).collect()}
    assert got == {
        ("shop", 1): (2, 40, 2, 10, pytest.approx(160 / 3)),
        ("shop", 2): (2, 100, 5, None, pytest.approx(100 / 3)),
        ("user", 1): (2, 110, 1, 10, 30),
        ("user", 2): (1, 30, 3, 10, 42.5),
        ("user", 3): (1, 0, 5, None, 50),
    }


def test_daily_and_rolling_order_values(spark):
    rows = [(1, 1, 10, "01"), (78, 2, 100, "01"), (1, 3, 20, "02"), (1, 3, None, "02"), (1, 4, 60, "04"), (1, 4, 7, None)]
    df = spark.createDataFrame(rows, SCHEMA + ", day string")
    df = df.withColumn("created_at", F.concat(F.lit("2026-03-"), "day", F.lit(" 23:59:59")).cast("timestamp_ntz"))
    daily = {(r.shop_id, r.order_date.day): tuple(r)[2:] for r in ops.daily_aov_by_shop(df).collect()}
    assert daily == {(1, 1): (1, 10, 10, 10), (78, 1): (1, 100, 100, 100), (1, 2): (2, 20, 20, 20), (1, 4): (1, 60, 60, 60)}
    rolling = {r.order_day.day: tuple(r)[1:] for r in ops.rolling_aov(df, days=2).collect()}
    assert rolling == {1: (2, 55, 10, 55), 2: (4, 32.5, 15, 20), 4: (1, 60, 60, 60)}
