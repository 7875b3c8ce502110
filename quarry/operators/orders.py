"""Order-table operators: exclusions, average order value, drill-downs.

Every operator takes a DataFrame of order rows (``shop_id``, ``user_id``,
``order_amount`` and any other columns) and returns a DataFrame.  Repeated
rows always count as often as they occur.

Two-segment results (``raw`` = every row, ``cleaned`` = rows left after the
exclusions) are computed in a single aggregation over one read: each segment
is a set of conditional aggregates, and the one result row is turned into two
with ``inline``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.stats import (
    DEFAULT_EXCLUDED_SHOPS,
    DEFAULT_EXCLUDED_USERS,
    fences,
    kept_after_exclusions,
    naive_average,
)
from quarry.operators.profiling import by_segment, segment_histogram, value_histogram
from quarry.operators.quantiles import quantiles, quantiles_by, running_counts
from quarry.operators.ranking import top_k_per_group, with_position, with_running_totals
from quarry.session import checkpoint

SEGMENTS = ("raw", "cleaned")
AMOUNT = "order_amount"


def _two_segments(row_fields: dict[str, tuple[Column, Column]]) -> Column:
    """``inline`` argument turning per-segment aggregate columns into two rows."""
    structs = []
    for i, segment in enumerate(SEGMENTS):
        fields = [F.lit(segment).alias("segment")]
        fields += [pair[i].alias(name) for name, pair in row_fields.items()]
        structs.append(F.struct(*fields))
    return F.inline(F.array(*structs))


def project_columns(orders: DataFrame) -> DataFrame:
    """The three columns the analysis uses, plus the amount under the name ``amount``."""
    return orders.select("shop_id", "user_id", AMOUNT, F.col(AMOUNT).alias("amount"))


def filter_equals(orders: DataFrame, predicate: str = "shop_id == 78") -> DataFrame:
    """Rows matching an equality written as text, e.g. ``shop_id == 78``.

    The text is a Spark SQL expression, so string values need quotes; NULLs
    never match.
    """
    return orders.where(F.expr(predicate))


def exclude_keys(
    orders: DataFrame,
    users: Iterable = DEFAULT_EXCLUDED_USERS,
    shops: Iterable = DEFAULT_EXCLUDED_SHOPS,
) -> DataFrame:
    """Drop rows of the excluded users (in every shop) and of the excluded shops.

    A NULL user or shop never matches an excluded key, so such rows stay.
    """
    return orders.where(kept_after_exclusions(users, shops))


def exclude_key_table(orders: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` appears in a table of keys; NULL keys stay."""
    return orders.join(keys.select(column).distinct(), column, "left_anti")


def naive_aov(orders: DataFrame) -> DataFrame:
    """Sum of all amounts divided by the number of rows (NULL amounts included)."""
    return orders.agg(naive_average(F.sum(AMOUNT), F.count(F.lit(1))).alias("naive_aov"))


def mean_order_value(orders: DataFrame, users=DEFAULT_EXCLUDED_USERS, shops=DEFAULT_EXCLUDED_SHOPS) -> DataFrame:
    """Mean of the non-NULL amounts, raw and cleaned, from one aggregation."""
    keep = kept_after_exclusions(users, shops)
    amount = F.col(AMOUNT)
    cleaned = F.when(keep, amount)
    agg = orders.agg(
        F.count(amount).alias("raw_n"),
        F.sum(amount).alias("raw_sum"),
        F.count(cleaned).alias("clean_n"),
        F.sum(cleaned).alias("clean_sum"),
    )
    return agg.select(
        _two_segments(
            {
                "mean_amount": (
                    F.try_divide(F.col("raw_sum").cast("double"), F.col("raw_n")),
                    F.try_divide(F.col("clean_sum").cast("double"), F.col("clean_n")),
                ),
                "n_amounts": (F.col("raw_n"), F.col("clean_n")),
            }
        )
    )


def _medians(hist: DataFrame) -> Column:
    """A scalar struct of the medians ``raw`` and ``clean`` of a segment histogram."""
    found = quantiles(running_counts(hist, ["segment"], AMOUNT), ["segment"], AMOUNT, (0.5,))

    def of(segment: str) -> Column:
        return F.max(F.when(F.col("segment") == segment, F.col("q0")))

    return found.agg(F.struct(of("raw").alias("raw"), of("cleaned").alias("clean"))).scalar()


def median_order_value(orders: DataFrame, users=DEFAULT_EXCLUDED_USERS, shops=DEFAULT_EXCLUDED_SHOPS) -> DataFrame:
    """Exact median of the non-NULL amounts, raw and cleaned."""
    one = orders.sparkSession.range(1).select(_medians(segment_histogram(orders, AMOUNT, users, shops)).alias("_m"))
    return one.select(_two_segments({"median_amount": (F.col("_m.raw"), F.col("_m.clean"))}))


def aov_report(orders: DataFrame, users=DEFAULT_EXCLUDED_USERS, shops=DEFAULT_EXCLUDED_SHOPS) -> DataFrame:
    """Order count, shop count, naive AOV, mean and median, raw and cleaned.

    The orders are read once, into counts per (shop, kept, amount); all figures
    come from those.
    """
    keep = kept_after_exclusions(users, shops)
    hist = checkpoint(value_histogram(orders, [F.col("shop_id"), keep.alias("_kept")], AMOUNT))
    by_shop = hist.groupBy("shop_id", "_kept").agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.col(AMOUNT) * F.col("_rows")).alias("_sum"),
        F.sum(F.when(F.col(AMOUNT).isNotNull(), F.col("_rows"))).alias("_amounts"),
    )

    def seg(prefix: str, cond: Column | None) -> list[Column]:
        def only(name: str) -> Column:
            return F.col(name) if cond is None else F.when(cond, F.col(name))

        return [
            F.coalesce(F.sum(only("_rows")), F.lit(0)).alias(f"{prefix}_n"),
            F.count_distinct(only("shop_id")).alias(f"{prefix}_shops"),
            F.sum(only("_sum")).alias(f"{prefix}_sum"),
            F.sum(only("_amounts")).alias(f"{prefix}_amounts"),
        ]

    medians = _medians(by_segment(hist, AMOUNT))
    agg = by_shop.agg(*seg("raw", None), *seg("clean", F.col("_kept"))).withColumn("_m", medians)
    agg = agg.select("*", F.col("_m.raw").alias("raw_median"), F.col("_m.clean").alias("clean_median"))

    def pair(suffix: str) -> tuple[Column, Column]:
        return F.col(f"raw_{suffix}"), F.col(f"clean_{suffix}")

    return agg.select(
        _two_segments(
            {
                "n_orders": pair("n"),
                "n_shops": pair("shops"),
                "naive_aov": tuple(
                    naive_average(F.col(f"{p}_sum"), F.col(f"{p}_n")) for p in ("raw", "clean")
                ),
                "mean_aov": tuple(
                    F.try_divide(F.col(f"{p}_sum").cast("double"), F.col(f"{p}_amounts")) for p in ("raw", "clean")
                ),
                "median_aov": pair("median"),
            }
        )
    )


def daily_aov_by_shop(orders: DataFrame) -> DataFrame:
    """Per shop and order day: row count, amount total, mean and exact median amount.

    Rows without a shop or a timestamp are left out; the day is the calendar
    date of ``created_at``, so late rows count on the day they carry.  All
    figures come from one histogram of (shop, day, amount), so a busy shop adds
    one row per distinct amount and day rather than per order.
    """
    keys = ["shop_id", "order_date"]
    present = orders.where(F.col("shop_id").isNotNull() & F.col("created_at").isNotNull())
    dated = present.select("shop_id", F.to_date("created_at").alias("order_date"), AMOUNT)
    amount, rows = F.col(AMOUNT), F.col("_rows")
    counted = running_counts(dated.groupBy(*keys, AMOUNT).agg(F.count(F.lit(1)).alias("_rows")), keys, AMOUNT)
    totals = counted.groupBy(*keys).agg(
        F.sum(rows).alias("n_orders"), F.sum(amount * rows).alias("total_amount"), F.max("_n").alias("_amounts")
    )
    return totals.join(quantiles(counted, keys, AMOUNT, (0.5,)), keys).select(
        *keys,
        F.col("n_orders").cast("long").alias("n_orders"),
        F.coalesce(F.col("total_amount"), F.lit(0)).cast("long").alias("total_amount"),
        F.try_divide(F.col("total_amount").cast("double"), F.col("_amounts")).alias("mean_amount"),
        F.col("q0").alias("median_amount"),
    )


# Case- and accent-insensitive Unicode collation used to fold payment-method spellings.
FOLDING_COLLATION = "UNICODE_CI_AI"


def payment_method_mix(orders: DataFrame) -> DataFrame:
    """Orders and amount per payment method, spellings folded, with their shares.

    Methods that differ only in case, surrounding spaces or accents are one
    method (``Credit_Card`` and ``credit_card``, ``crédit`` and ``credit``);
    ``payment_method`` shows the group's smallest lower-cased spelling, and
    missing methods form a NULL row.  Rows are first counted per raw spelling
    with a hash aggregation, so the folding regroups only a handful of rows.
    """
    raw = orders.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(AMOUNT).alias("_amount")
    )
    folded = F.collate(F.trim(F.col("payment_method")), FOLDING_COLLATION)
    mix = raw.groupBy(folded.alias("_key")).agg(
        F.min(F.lower(F.trim(F.col("payment_method")))).alias("payment_method"),
        F.sum("_rows").alias("n_orders"),
        F.coalesce(F.sum("_amount"), F.lit(0)).alias("total_amount"),
    )
    totals = raw.agg(F.struct(F.sum("_rows").alias("rows"), F.sum("_amount").alias("amount"))).scalar()
    return mix.withColumn("_t", totals).select(
        "payment_method",
        F.col("n_orders").cast("long").alias("n_orders"),
        F.try_divide(F.col("n_orders").cast("double"), F.col("_t.rows")).alias("order_share"),
        F.col("total_amount").cast("long").alias("total_amount"),
        F.try_divide(F.col("total_amount").cast("double"), F.col("_t.amount")).alias("amount_share"),
    )


def aov_by_shop(orders: DataFrame) -> DataFrame:
    """Mean amount and row count per non-NULL shop."""
    return (
        orders.where(F.col("shop_id").isNotNull())
        .groupBy("shop_id")
        .agg(F.avg(AMOUNT).alias("mean_amount"), F.count(F.lit(1)).alias("n_orders"))
    )


def shops_by_mean(orders: DataFrame, descending: bool = True) -> DataFrame:
    """Shops ranked by mean amount (NULL means last, ties by shop id), with ``position``."""
    means = aov_by_shop(orders).select("shop_id", "mean_amount")
    mean = F.col("mean_amount")
    order = [mean.desc_nulls_last() if descending else mean.asc_nulls_last(), F.col("shop_id").asc()]
    return with_position(means, order).select("position", "shop_id", "mean_amount")


def spend_by_user(orders: DataFrame, shop_id: int = 42) -> DataFrame:
    """Total spend (0 when every amount is NULL) and row count per buyer of one shop."""
    return (
        orders.where((F.col("shop_id") == F.lit(shop_id)) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.coalesce(F.sum(AMOUNT), F.lit(0)).alias("total_spend"),
            F.count(F.lit(1)).alias("n_orders"),
        )
    )


def head_rows(orders: DataFrame, n: int = 5, key: str = "order_id") -> DataFrame:
    """The first ``n`` rows by ``key``, ties broken by the other columns in table order."""
    from pyspark.sql import Window

    order = [F.col(key).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in orders.columns if c != key]
    first = orders.orderBy(*order).limit(n)
    numbered = first.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.select("position", *orders.columns)


def top_orders(orders: DataFrame, shops: Sequence[int] = (78, 42), k: int = 20) -> DataFrame:
    """The ``k`` largest orders of each given shop, numbered by ``rank``."""
    rest = [c for c in orders.columns if c not in ("shop_id", AMOUNT, "order_id")]
    order = [F.col(AMOUNT).desc_nulls_last(), F.col("order_id").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in rest]
    picked = orders.where(F.col("shop_id").isin(list(shops)))
    ranked = top_k_per_group(picked, ["shop_id"], order, k, name="rank")
    return ranked.select("shop_id", "rank", *[c for c in orders.columns if c != "shop_id"])


def outlier_shops(orders: DataFrame) -> DataFrame:
    """Shops whose mean amount lies outside Tukey's fences over all shop means."""
    means = checkpoint(aov_by_shop(orders).select("shop_id", "mean_amount"))
    lo, hi = fences(F.col("q0"), F.col("q1"))
    bounds = quantiles_by(means, [], "mean_amount", (0.25, 0.75)).select(F.struct(lo.alias("lo"), hi.alias("hi")).alias("b")).scalar()
    mean = F.col("mean_amount")
    return (
        means.withColumn("_b", bounds)
        .select("shop_id", "mean_amount", F.col("_b.lo").alias("lower_fence"), F.col("_b.hi").alias("upper_fence"))
        .where((mean < F.col("lower_fence")) | (mean > F.col("upper_fence")))
    )


def heavy_buyers(orders: DataFrame) -> DataFrame:
    """Buyers whose total spend in a shop is above that shop's upper Tukey fence.

    The buyers' totals are computed once; their exact quartiles spread a shop
    with a third of all buyers over many tasks.
    """
    totals = checkpoint(
        orders.where(F.col("shop_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("shop_id", "user_id")
        .agg(F.coalesce(F.sum(AMOUNT), F.lit(0)).alias("total_spend"))
    )
    quartiles = quantiles_by(totals, ["shop_id"], "total_spend", (0.25, 0.75))
    _, hi = fences(F.col("q0"), F.col("q1"))
    limits = quartiles.select("shop_id", hi.alias("upper_fence"))
    return (
        totals.join(limits, "shop_id")
        .where(F.col("total_spend") > F.col("upper_fence"))
        .select("shop_id", "user_id", "total_spend", "upper_fence")
    )


# Relative rank error of the approximate quantiles: 1 / accuracy = 0.0001.
APPROX_ACCURACY = 10000
# HyperLogLog sketch size 2^14 buckets: about 0.8% relative standard error.
HLL_LG_K = 14


def approx_median_order_value(
    orders: DataFrame, users=DEFAULT_EXCLUDED_USERS, shops=DEFAULT_EXCLUDED_SHOPS, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Approximate median amount, raw and cleaned, in bounded memory per task."""
    keep = kept_after_exclusions(users, shops)
    amount = F.col(AMOUNT)
    agg = orders.agg(
        F.percentile_approx(amount, 0.5, accuracy).alias("raw"),
        F.percentile_approx(F.when(keep, amount), 0.5, accuracy).alias("clean"),
    )
    return agg.select(_two_segments({"approx_median": (F.col("raw"), F.col("clean"))}))


def approx_quartiles_by_shop(orders: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quartiles of the amounts per shop, with the exact value count."""
    q = F.percentile_approx(AMOUNT, [0.25, 0.5, 0.75], accuracy)
    return (
        orders.where(F.col("shop_id").isNotNull())
        .groupBy("shop_id")
        .agg(F.count(AMOUNT).alias("n"), q.alias("q"))
        .select("shop_id", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"))
    )


def approx_distinct_users(orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct buyers per shop, plus a whole-table row with NULL shop.

    One HyperLogLog sketch per shop (NULL shop included) is built in a single
    aggregation and kept; the whole-table figure is the union of those sketches.
    """
    sketches = checkpoint(orders.groupBy("shop_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("_sketch")))
    per_shop = sketches.where(F.col("shop_id").isNotNull()).select(
        "shop_id", F.hll_sketch_estimate("_sketch").alias("approx_users")
    )
    total = sketches.agg(F.hll_union_agg("_sketch").alias("_sketch")).select(
        F.lit(None).cast("long").alias("shop_id"),
        F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).alias("approx_users"),
    )
    return per_shop.unionByName(total)


def aov_influence(orders: DataFrame) -> DataFrame:
    """Per shop and per buyer: order count, total, items per order, amount per item, and the AOV without them.

    ``aov_without`` is the naive average over all other rows, so a value far
    below the overall average marks who inflates it; items per order and
    amount per item tell bulk from price.
    """
    amount, items = F.col(AMOUNT), F.col("total_items")
    both = amount.isNotNull() & items.isNotNull()

    def totals(key: str, kind: str) -> DataFrame:
        return orders.groupBy(F.col(key).alias("id")).agg(
            F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("n_orders"),
            F.coalesce(F.sum(amount), F.lit(0)).alias("total_amount"),
            F.avg(items).alias("items_per_order"),
            F.try_divide(F.sum(F.when(both, amount)), F.sum(F.when(both, items))).alias("amount_per_item"),
        )

    shops = checkpoint(totals("shop_id", "shop"))
    overall = shops.agg(F.struct(F.sum("n_orders").alias("n"), F.sum("total_amount").alias("amount"))).scalar()
    rows = shops.unionByName(totals("user_id", "user")).where("id IS NOT NULL").withColumn("_all", overall)
    others = F.try_divide((F.col("_all.amount") - F.col("total_amount")).cast("double"), F.col("_all.n") - F.col("n_orders"))
    return rows.select(
        "kind", "id", "n_orders", "total_amount", "items_per_order", "amount_per_item", others.alias("aov_without")
    )


def rolling_aov(
    orders: DataFrame, days: int = 30, users=DEFAULT_EXCLUDED_USERS, shops=DEFAULT_EXCLUDED_SHOPS
) -> DataFrame:
    """Per day with orders, over that day and the ``days - 1`` before it: count, naive AOV, cleaned mean, exact median.

    Orders are first counted per (day, kept, amount); only those counts are
    repeated for the windows they fall into.
    """
    day = F.to_date("created_at").alias("_day")
    keep = kept_after_exclusions(users, shops).alias("_kept")
    hist = checkpoint(value_histogram(orders.where("created_at IS NOT NULL"), [day, keep], AMOUNT))
    windows = F.explode(F.sequence("_day", F.date_add("_day", days - 1), F.expr("INTERVAL 1 DAY")))
    present = hist.select(F.col("_day").alias("order_day")).distinct()
    rows, amount = F.col("_rows"), F.col(AMOUNT)
    kept = F.when(F.col("_kept"), rows).otherwise(0)
    spread = hist.select(windows.alias("order_day"), AMOUNT, rows, kept.alias("_clean")).join(present, "order_day", "left_semi")
    values = spread.groupBy("order_day", AMOUNT).agg(F.sum("_rows").alias("_rows"), F.sum("_clean").alias("_clean"))
    counted = running_counts(values, ["order_day"], AMOUNT)
    sums = counted.groupBy("order_day").agg(
        F.sum("_rows").alias("n_orders"),
        F.sum(amount * rows).alias("_sum"),
        F.sum(amount * F.col("_clean")).cast("double").alias("_clean_sum"),
        F.sum(F.when(amount.isNotNull(), F.col("_clean"))).alias("_clean_n"),
    )
    return sums.join(quantiles(counted, ["order_day"], AMOUNT, (0.5,)), "order_day").select(
        "order_day",
        "n_orders",
        naive_average(F.col("_sum"), F.col("n_orders")).alias("naive_aov"),
        F.try_divide("_clean_sum", "_clean_n").alias("cleaned_aov"),
        F.col("q0").alias("median_aov"),
    )


def aov_change(orders: DataFrame) -> DataFrame:
    """Per week and shop, how much the shop moved the average order value since the week before.

    ``mix_effect`` is what the shop's larger or smaller share of all orders did,
    ``value_effect`` what its dearer or cheaper orders did; over all shops of a week both
    add up to the change of the overall mean.  Weeks start on Monday, need rows in the
    week before, and count rows that have an amount and a time.

    The orders are counted once per (week, shop).  Each count then stands for its own
    week and, as the "before" half, for the next one, so no week is joined with another.
    """
    week = F.trunc(F.to_date("created_at"), "week")
    counted = orders.where(F.col(AMOUNT).isNotNull() & F.col("created_at").isNotNull())
    weeks = counted.groupBy(week.alias("week_start"), "shop_id").agg(F.count("*").alias("n"), F.sum(AMOUNT).alias("amount"))
    figures = ("n_orders", "_now", "n_before", "_before")
    none = F.lit(0).cast("long")

    def half(start: Column, *values: Column) -> Column:
        return F.struct(start.alias("week_start"), *(value.alias(name) for name, value in zip(figures, values)))

    halves = F.array(
        half(F.col("week_start"), F.col("n"), F.col("amount"), none, none),
        half(F.date_add("week_start", 7), none, none, F.col("n"), F.col("amount")),
    )
    shops = weeks.select("shop_id", F.inline(halves)).groupBy("week_start", "shop_id")
    shops = checkpoint(shops.agg(*(F.sum(name).alias(name) for name in figures)))
    overall = shops.groupBy("week_start").agg(
        F.sum("n_orders").alias("_all_now"), F.sum("n_before").alias("_all_before"), F.sum("_before").alias("_amount_before")
    )
    share, share_before = F.col("n_orders") / F.col("_all_now"), F.col("n_before") / F.col("_all_before")
    mean, mean_before = F.try_divide("_now", "n_orders"), F.try_divide("_before", "n_before")
    mean_of_all = F.col("_amount_before") / F.col("_all_before")
    return (
        shops.join(overall.where("_all_now > 0 AND _all_before > 0"), "week_start")
        .select(
            "week_start",
            "shop_id",
            "n_orders",
            "n_before",
            ((share - share_before) * (F.coalesce(mean_before, mean) - mean_of_all)).alias("mix_effect"),
            F.coalesce(share * (mean - mean_before), F.lit(0.0)).alias("value_effect"),
        )
    )


def find_culprits(orders: DataFrame) -> DataFrame:
    """The shops, or single buyers within a shop, that lift a shop's mean amount above the fence of all shop means.

    A suspect shop's buyers leave in order of their total amount until the mean of its
    other rows is within the fence.  Those buyers are the culprits (``kind`` 'user'),
    unless that takes more than half of them or never succeeds: then the shop
    itself is (``kind`` 'shop').  Rows without an amount don't count.

    Orders are first summed per shop and buyer.  The buyers of one shop may
    span many tasks, as running totals tell what is left after each of them.
    """
    present = orders.where(F.col("shop_id").isNotNull() & F.col(AMOUNT).isNotNull())
    buyers = checkpoint(
        present.groupBy("shop_id", "user_id").agg(F.count("*").alias("n_orders"), F.sum(AMOUNT).alias("total_amount"))
    )
    shops = buyers.groupBy("shop_id").agg(
        F.sum("n_orders").alias("_rows"), F.sum("total_amount").alias("_amount"), F.count("user_id").alias("_buyers")
    )
    shops = checkpoint(shops.withColumn("_mean", F.col("_amount") / F.col("_rows")))
    _, upper = fences(F.col("q0"), F.col("q1"))
    limit = quantiles_by(shops, [], "_mean", (0.25, 0.75)).select(upper).scalar()
    suspects = shops.withColumn("_upper", limit).where("_mean > _upper")
    ranked = with_running_totals(
        buyers.where("user_id IS NOT NULL").join(suspects, "shop_id"),
        ["shop_id"],
        [F.col("total_amount").desc(), F.col("user_id")],
        {"_rank": F.lit(1), "_rows_out": "n_orders", "_amount_out": "total_amount"},
    )
    mean_left = F.try_divide(F.col("_amount") - F.col("_amount_out"), F.col("_rows") - F.col("_rows_out"))
    enough = ranked.where(mean_left <= F.col("_upper")).groupBy("shop_id").agg(F.min("_rank").alias("_last"))
    enough = enough.join(suspects, "shop_id").where("2 * _last <= _buyers").select("shop_id", "_last")
    users = ranked.join(enough, "shop_id").where("_rank <= _last")
    whole = suspects.join(enough, "shop_id", "left_anti")
    return users.select(F.lit("user").alias("kind"), "shop_id", "user_id", "n_orders", "total_amount").unionByName(
        whole.select(
            F.lit("shop").alias("kind"),
            "shop_id",
            F.lit(None).cast("long").alias("user_id"),
            F.col("_rows").alias("n_orders"),
            F.col("_amount").alias("total_amount"),
        )
    )


def without_culprits(orders: DataFrame, culprits: DataFrame) -> DataFrame:
    """The orders left without :func:`find_culprits`: a buyer's are dropped in every shop, NULL keys stay."""
    left = exclude_key_table(orders, culprits.where("kind = 'user'"), "user_id")
    return exclude_key_table(left, culprits.where("kind = 'shop'"), "shop_id").select(*orders.columns)


def compare_order_values(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Number, mean and exact median of the non-NULL amounts in both tables, one row each."""
    both = raw.select(F.lit("raw").alias("segment"), AMOUNT).unionByName(cleaned.select(F.lit("cleaned").alias("segment"), AMOUNT))
    hist = both.where(F.col(AMOUNT).isNotNull()).groupBy("segment", AMOUNT).agg(F.count("*").alias("_rows"))
    counted = running_counts(hist, ["segment"], AMOUNT)
    means = counted.groupBy("segment").agg(
        F.sum("_rows").alias("n_amounts"), (F.sum(F.col(AMOUNT) * F.col("_rows")) / F.sum("_rows")).alias("mean_amount")
    )
    medians = quantiles(counted, ["segment"], AMOUNT, (0.5,)).withColumnRenamed("q0", "median_amount")
    return means.join(medians, "segment")
