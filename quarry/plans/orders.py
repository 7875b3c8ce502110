"""Order-analysis jobs over the ``shop_orders`` table of a folder.

Each job takes ``(spark, root)``, reads ``shop_orders`` from the catalog or
from ``<root>/shop_orders.parquet`` and returns the result DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over a view named
``shop_orders``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.stats import DEFAULT_EXCLUDED_SHOPS, DEFAULT_EXCLUDED_USERS
from quarry.operators import orders as ops
from quarry.operators import profiling as prof
from quarry.session import materialize, work_path
from quarry.sources.tables import TableNames, Tables


def _orders(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    return Tables(spark, root, names).shop_orders


# Shared SQL fragment: the rows left after dropping user 607 and shop 78, NULL keys kept.
CLEANED_ORDERS_SQL = """
SELECT * FROM shop_orders
WHERE NOT coalesce(user_id IN (607), false) AND NOT coalesce(shop_id IN (78), false)
"""


def aov_report(
    spark: SparkSession,
    root: str,
    users: Sequence[int] = DEFAULT_EXCLUDED_USERS,
    shops: Sequence[int] = DEFAULT_EXCLUDED_SHOPS,
    names: TableNames | None = None,
) -> DataFrame:
    """Order count, shop count, naive AOV, mean and median, raw and cleaned."""
    return ops.aov_report(_orders(spark, root, names), users, shops)


AOV_REPORT_SQL = f"""
WITH seg AS (
  SELECT 'raw' AS segment, * FROM shop_orders
  UNION ALL SELECT 'cleaned' AS segment, * FROM ({CLEANED_ORDERS_SQL}) c
)
SELECT s.segment,
       count(o.segment)::BIGINT AS n_orders,
       count(DISTINCT o.shop_id)::BIGINT AS n_shops,
       CASE WHEN count(o.segment) = 0 THEN NULL
            ELSE coalesce(sum(o.order_amount), 0)::DOUBLE / count(o.segment) END AS naive_aov,
       avg(o.order_amount)::DOUBLE AS mean_aov,
       median(o.order_amount)::DOUBLE AS median_aov
FROM (VALUES ('raw'), ('cleaned')) s(segment) LEFT JOIN seg o ON o.segment = s.segment
GROUP BY s.segment
"""


def naive_aov(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Sum of all amounts over the number of rows."""
    return ops.naive_aov(_orders(spark, root, names))


NAIVE_AOV_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE coalesce(sum(order_amount), 0)::DOUBLE / count(*) END AS naive_aov
FROM shop_orders
"""


def mean_order_value(
    spark: SparkSession,
    root: str,
    users: Sequence[int] = DEFAULT_EXCLUDED_USERS,
    shops: Sequence[int] = DEFAULT_EXCLUDED_SHOPS,
    names: TableNames | None = None,
) -> DataFrame:
    """Mean of the non-NULL amounts, raw and cleaned."""
    return ops.mean_order_value(_orders(spark, root, names), users, shops)


MEAN_ORDER_VALUE_SQL = f"""
SELECT 'raw' AS segment, avg(order_amount)::DOUBLE AS mean_amount, count(order_amount)::BIGINT AS n_amounts
FROM shop_orders
UNION ALL
SELECT 'cleaned', avg(order_amount)::DOUBLE, count(order_amount)::BIGINT FROM ({CLEANED_ORDERS_SQL}) c
"""


def median_order_value(
    spark: SparkSession,
    root: str,
    users: Sequence[int] = DEFAULT_EXCLUDED_USERS,
    shops: Sequence[int] = DEFAULT_EXCLUDED_SHOPS,
    names: TableNames | None = None,
) -> DataFrame:
    """Exact median of the non-NULL amounts, raw and cleaned."""
    return ops.median_order_value(_orders(spark, root, names), users, shops)


MEDIAN_ORDER_VALUE_SQL = f"""
SELECT 'raw' AS segment, median(order_amount)::DOUBLE AS median_amount FROM shop_orders
UNION ALL
SELECT 'cleaned', median(order_amount)::DOUBLE FROM ({CLEANED_ORDERS_SQL}) c
"""


def project_columns(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """shop_id, user_id, order_amount and order_amount again as amount."""
    return ops.project_columns(_orders(spark, root, names))


PROJECT_COLUMNS_SQL = "SELECT shop_id, user_id, order_amount, order_amount AS amount FROM shop_orders"


def filter_equals(
    spark: SparkSession, root: str, predicate: str = "shop_id == 78", names: TableNames | None = None
) -> DataFrame:
    """Rows of one shop (or any ``column == value`` predicate)."""
    return ops.filter_equals(_orders(spark, root, names), predicate)


FILTER_EQUALS_SQL = "SELECT * FROM shop_orders WHERE shop_id = 78"


def exclude_keys(
    spark: SparkSession,
    root: str,
    users: Sequence[int] = DEFAULT_EXCLUDED_USERS,
    shops: Sequence[int] = DEFAULT_EXCLUDED_SHOPS,
    names: TableNames | None = None,
) -> DataFrame:
    """Rows left after dropping the excluded users everywhere and all of the excluded shops."""
    return ops.exclude_keys(_orders(spark, root, names), users, shops)


EXCLUDE_KEYS_SQL = CLEANED_ORDERS_SQL


def duplicate_rows(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """n - 1 rows for every whole row occurring n times."""
    return prof.duplicate_rows(_orders(spark, root, names))


DUPLICATE_ROWS_SQL = """
SELECT order_id, shop_id, user_id, order_amount, total_items, payment_method, created_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id, shop_id, user_id, order_amount, total_items, payment_method, created_at) AS k
      FROM shop_orders) t
WHERE k > 1
"""


def column_profile(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Type and non-NULL count of every column, with the row count."""
    return prof.column_profile(_orders(spark, root, names))


COLUMN_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n, count(order_id) AS a, count(shop_id) AS b, count(user_id) AS u,
         count(order_amount) AS m, count(total_items) AS t, count(payment_method) AS p, count(created_at) AS d
  FROM shop_orders)
SELECT * FROM (
  SELECT 1::BIGINT AS position, 'order_id' AS column_name, 'bigint' AS data_type, a::BIGINT AS non_null, n::BIGINT AS n_rows FROM c
  UNION ALL SELECT 2, 'shop_id', 'bigint', b, n FROM c
  UNION ALL SELECT 3, 'user_id', 'bigint', u, n FROM c
  UNION ALL SELECT 4, 'order_amount', 'bigint', m, n FROM c
  UNION ALL SELECT 5, 'total_items', 'bigint', t, n FROM c
  UNION ALL SELECT 6, 'payment_method', 'string', p, n FROM c
  UNION ALL SELECT 7, 'created_at', 'timestamp_ntz', d, n FROM c)
"""

_NUMERIC_ORDER_COLUMNS = ["order_id", "shop_id", "user_id", "order_amount", "total_items"]


def _describe_sql(source: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c})::DOUBLE AS mean,
       stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50,
       quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max FROM ({source}) s"""
        )
    return "\nUNION ALL\n".join(parts)


def describe_table(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Summary statistics of every numeric order column, ids included."""
    return prof.describe(_orders(spark, root, names))


DESCRIBE_TABLE_SQL = _describe_sql("SELECT * FROM shop_orders", _NUMERIC_ORDER_COLUMNS)


def describe_column(
    spark: SparkSession, root: str, column: str = "order_amount", names: TableNames | None = None
) -> DataFrame:
    """Summary statistics of one column, by default the amount."""
    return prof.describe(_orders(spark, root, names), [column])


DESCRIBE_COLUMN_SQL = _describe_sql("SELECT * FROM shop_orders", ["order_amount"])


def describe_cleaned(
    spark: SparkSession,
    root: str,
    users: Sequence[int] = DEFAULT_EXCLUDED_USERS,
    shops: Sequence[int] = DEFAULT_EXCLUDED_SHOPS,
    names: TableNames | None = None,
) -> DataFrame:
    """Summary statistics of every numeric column after the exclusions."""
    return prof.describe(ops.exclude_keys(_orders(spark, root, names), users, shops), _NUMERIC_ORDER_COLUMNS)


DESCRIBE_CLEANED_SQL = _describe_sql(CLEANED_ORDERS_SQL, _NUMERIC_ORDER_COLUMNS)


def distinct_count(
    spark: SparkSession, root: str, column: str = "shop_id", names: TableNames | None = None
) -> DataFrame:
    """Exact number of distinct non-NULL values of one column."""
    from pyspark.sql import functions as F

    return _orders(spark, root, names).agg(F.count_distinct(column).alias("n_distinct")).select(
        F.lit(column).alias("column_name"), "n_distinct"
    )


DISTINCT_COUNT_SQL = "SELECT 'shop_id' AS column_name, count(DISTINCT shop_id)::BIGINT AS n_distinct FROM shop_orders"


def aov_by_shop(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Mean amount and row count per shop."""
    return ops.aov_by_shop(_orders(spark, root, names))


AOV_BY_SHOP_SQL = """
SELECT shop_id, avg(order_amount)::DOUBLE AS mean_amount, count(*)::BIGINT AS n_orders
FROM shop_orders WHERE shop_id IS NOT NULL GROUP BY shop_id
"""


def daily_aov_by_shop(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Daily order count, total, mean and median amount per shop."""
    return ops.daily_aov_by_shop(_orders(spark, root, names))


DAILY_AOV_BY_SHOP_SQL = """
SELECT shop_id, CAST(created_at AS DATE) AS order_date, count(*)::BIGINT AS n_orders,
       coalesce(sum(order_amount), 0)::BIGINT AS total_amount, avg(order_amount)::DOUBLE AS mean_amount,
       median(order_amount)::DOUBLE AS median_amount
FROM shop_orders WHERE shop_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY shop_id, CAST(created_at AS DATE)
"""


def payment_method_mix(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Orders and amount per payment method with case, spaces and accents folded."""
    return ops.payment_method_mix(_orders(spark, root, names))


PAYMENT_METHOD_MIX_SQL = """
WITH t AS (SELECT count(*) AS rows, sum(order_amount) AS amount FROM shop_orders)
SELECT min(lower(trim(payment_method))) AS payment_method, count(*)::BIGINT AS n_orders,
       count(*)::DOUBLE / any_value(t.rows) AS order_share,
       coalesce(sum(order_amount), 0)::BIGINT AS total_amount,
       coalesce(sum(order_amount), 0)::DOUBLE / nullif(any_value(t.amount), 0) AS amount_share
FROM shop_orders, t
GROUP BY lower(strip_accents(trim(payment_method)))
"""


def sort_rows(spark: SparkSession, root: str, descending: bool = True, names: TableNames | None = None) -> DataFrame:
    """Shops ranked by mean amount, highest first."""
    return ops.shops_by_mean(_orders(spark, root, names), descending)


SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY mean_amount DESC NULLS LAST, shop_id)::BIGINT AS position, shop_id, mean_amount
FROM (SELECT shop_id, avg(order_amount)::DOUBLE AS mean_amount FROM shop_orders
      WHERE shop_id IS NOT NULL GROUP BY shop_id) t
"""


def spend_by_user(spark: SparkSession, root: str, shop_id: int = 42, names: TableNames | None = None) -> DataFrame:
    """Total spend per buyer within one shop."""
    return ops.spend_by_user(_orders(spark, root, names), shop_id)


SPEND_BY_USER_SQL = """
SELECT user_id, coalesce(sum(order_amount), 0)::BIGINT AS total_spend, count(*)::BIGINT AS n_orders
FROM shop_orders WHERE shop_id = 42 AND user_id IS NOT NULL GROUP BY user_id
"""


def head_rows(
    spark: SparkSession, root: str, n: int = 5, key: str = "order_id", names: TableNames | None = None
) -> DataFrame:
    """The first five rows by order id."""
    return ops.head_rows(_orders(spark, root, names), n, key)


HEAD_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY order_id NULLS LAST, shop_id NULLS LAST, user_id NULLS LAST,
         order_amount NULLS LAST, total_items NULLS LAST, payment_method NULLS LAST, created_at NULLS LAST)::BIGINT
         AS position, *
FROM shop_orders
ORDER BY position LIMIT 5
"""


def top_orders(
    spark: SparkSession, root: str, shops: Sequence[int] = (78, 42), k: int = 20, names: TableNames | None = None
) -> DataFrame:
    """The ``k`` largest orders of each given shop (by default the 20 largest of shops 78 and 42)."""
    return ops.top_orders(_orders(spark, root, names), shops, k)


TOP_ORDERS_SQL = """
SELECT shop_id, rank, order_id, user_id, order_amount, total_items, payment_method, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY order_amount DESC NULLS LAST,
        order_id NULLS LAST, user_id NULLS LAST, total_items NULLS LAST, payment_method NULLS LAST,
        created_at NULLS LAST)::BIGINT AS rank
      FROM shop_orders WHERE shop_id IN (78, 42)) t
WHERE rank <= 20
"""


def outlier_shops(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Shops whose mean amount is an outlier among all shop means."""
    return ops.outlier_shops(_orders(spark, root, names))


OUTLIER_SHOPS_SQL = """
WITH m AS (SELECT shop_id, avg(order_amount)::DOUBLE AS mean_amount FROM shop_orders
           WHERE shop_id IS NOT NULL GROUP BY shop_id),
     f AS (SELECT quantile_cont(mean_amount, 0.25) AS q1, quantile_cont(mean_amount, 0.75) AS q3 FROM m)
SELECT shop_id, mean_amount, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM m, f
WHERE mean_amount < q1 - 1.5 * (q3 - q1) OR mean_amount > q3 + 1.5 * (q3 - q1)
"""


def heavy_buyers(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Buyers whose spend in a shop is above the shop's upper fence."""
    return ops.heavy_buyers(_orders(spark, root, names))


HEAVY_BUYERS_SQL = """
WITH t AS (SELECT shop_id, user_id, coalesce(sum(order_amount), 0)::BIGINT AS total_spend FROM shop_orders
           WHERE shop_id IS NOT NULL AND user_id IS NOT NULL GROUP BY shop_id, user_id),
     f AS (SELECT shop_id, quantile_cont(total_spend, 0.75) + 1.5 * (quantile_cont(total_spend, 0.75)
             - quantile_cont(total_spend, 0.25)) AS upper_fence FROM t GROUP BY shop_id)
SELECT t.shop_id, t.user_id, t.total_spend, f.upper_fence::DOUBLE AS upper_fence
FROM t JOIN f USING (shop_id) WHERE t.total_spend > f.upper_fence
"""


def box_stats(
    spark: SparkSession,
    root: str,
    users: Sequence[int] = DEFAULT_EXCLUDED_USERS,
    shops: Sequence[int] = DEFAULT_EXCLUDED_SHOPS,
    names: TableNames | None = None,
) -> DataFrame:
    """Box-plot numbers of the amounts, raw and cleaned."""
    return prof.box_stats_segments(_orders(spark, root, names), "order_amount", users, shops)


def _box_stats_sql(source: str, key: str) -> str:
    return f"""
WITH v AS ({source}),
q AS (SELECT {key}, quantile_cont(order_amount, 0.25) AS q1, quantile_cont(order_amount, 0.5) AS median,
             quantile_cont(order_amount, 0.75) AS q3 FROM v GROUP BY {key}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.{key}, f.q1::DOUBLE AS q1, f.median::DOUBLE AS median, f.q3::DOUBLE AS q3,
       f.lower_fence::DOUBLE AS lower_fence, f.upper_fence::DOUBLE AS upper_fence,
       least(min(CASE WHEN v.order_amount >= f.lower_fence THEN v.order_amount END), f.q1)::DOUBLE AS lower_whisker,
       greatest(max(CASE WHEN v.order_amount <= f.upper_fence THEN v.order_amount END), f.q3)::DOUBLE AS upper_whisker,
       count(CASE WHEN v.order_amount < f.lower_fence OR v.order_amount > f.upper_fence THEN 1 END)::BIGINT AS n_outliers
FROM f JOIN v USING ({key})
GROUP BY f.{key}, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence
"""


BOX_STATS_SQL = _box_stats_sql(
    f"SELECT 'raw' AS segment, * FROM shop_orders UNION ALL SELECT 'cleaned', * FROM ({CLEANED_ORDERS_SQL}) c",
    "segment",
)


def box_stats_by_shop(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Box-plot numbers of the amounts for each shop."""
    return prof.box_stats_by(_orders(spark, root, names), "shop_id", "order_amount")


BOX_STATS_BY_SHOP_SQL = _box_stats_sql("SELECT * FROM shop_orders WHERE shop_id IS NOT NULL", "shop_id")


def box_outliers(
    spark: SparkSession,
    root: str,
    users: Sequence[int] = DEFAULT_EXCLUDED_USERS,
    shops: Sequence[int] = DEFAULT_EXCLUDED_SHOPS,
    names: TableNames | None = None,
) -> DataFrame:
    """Rows beyond the box-plot fences, raw and cleaned."""
    return prof.box_outliers_segments(_orders(spark, root, names), "order_amount", users, shops)


BOX_OUTLIERS_SQL = f"""
WITH v AS (SELECT 'raw' AS segment, * FROM shop_orders
           UNION ALL SELECT 'cleaned', * FROM ({CLEANED_ORDERS_SQL}) c),
f AS (SELECT segment, quantile_cont(order_amount, 0.25) AS q1, quantile_cont(order_amount, 0.75) AS q3
      FROM v GROUP BY segment)
SELECT v.segment, order_id, shop_id, user_id, order_amount, total_items, payment_method, created_at
FROM v JOIN f USING (segment)
WHERE order_amount < q1 - 1.5 * (q3 - q1) OR order_amount > q3 + 1.5 * (q3 - q1)
"""


def box_outliers_by_shop(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Rows beyond their own shop's box-plot fences."""
    return prof.box_outliers_by(_orders(spark, root, names), "shop_id", "order_amount")


BOX_OUTLIERS_BY_SHOP_SQL = """
WITH f AS (SELECT shop_id, quantile_cont(order_amount, 0.25) AS q1, quantile_cont(order_amount, 0.75) AS q3
           FROM shop_orders WHERE shop_id IS NOT NULL GROUP BY shop_id)
SELECT o.*, (q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_fence, (q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_fence
FROM shop_orders o JOIN f USING (shop_id)
WHERE order_amount < q1 - 1.5 * (q3 - q1) OR order_amount > q3 + 1.5 * (q3 - q1)
"""


def approx_median_order_value(
    spark: SparkSession,
    root: str,
    users: Sequence[int] = DEFAULT_EXCLUDED_USERS,
    shops: Sequence[int] = DEFAULT_EXCLUDED_SHOPS,
    names: TableNames | None = None,
) -> DataFrame:
    """Approximate median amount, raw and cleaned, for very large tables."""
    return ops.approx_median_order_value(_orders(spark, root, names), users, shops)


def approx_quartiles_by_shop(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Approximate quartiles of the amounts per shop."""
    return ops.approx_quartiles_by_shop(_orders(spark, root, names))


def approx_distinct_users(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Approximate distinct buyers per shop and overall."""
    return ops.approx_distinct_users(_orders(spark, root, names))


def aov_influence(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """For every shop and buyer, the AOV without them, and whether price or volume sets them apart."""
    return ops.aov_influence(_orders(spark, root, names))


AOV_INFLUENCE_SQL = """
WITH k AS (SELECT 'shop' AS kind, shop_id AS id, * FROM shop_orders
           UNION ALL SELECT 'user', user_id, * FROM shop_orders),
a AS (SELECT count(*) AS n, coalesce(sum(order_amount), 0) AS amount FROM shop_orders),
g AS (SELECT kind, id, count(*)::BIGINT AS n_orders, coalesce(sum(order_amount), 0)::BIGINT AS total_amount,
             avg(total_items)::DOUBLE AS items_per_order,
             sum(order_amount) FILTER (total_items IS NOT NULL)::DOUBLE
               / nullif(sum(total_items) FILTER (order_amount IS NOT NULL), 0) AS amount_per_item
      FROM k WHERE id IS NOT NULL GROUP BY kind, id)
SELECT g.*, (a.amount - total_amount)::DOUBLE / nullif(a.n - n_orders, 0) AS aov_without FROM g, a
"""


def rolling_aov(
    spark: SparkSession,
    root: str,
    days: int = 30,
    users: Sequence[int] = DEFAULT_EXCLUDED_USERS,
    shops: Sequence[int] = DEFAULT_EXCLUDED_SHOPS,
    names: TableNames | None = None,
) -> DataFrame:
    """The average order value over the trailing days: naive, cleaned and as a median."""
    return ops.rolling_aov(_orders(spark, root, names), days, users, shops)


ROLLING_AOV_SQL = """
WITH o AS (SELECT *, created_at::DATE AS d,
                  NOT coalesce(user_id = 607, false) AND NOT coalesce(shop_id = 78, false) AS kept
           FROM shop_orders WHERE created_at IS NOT NULL)
SELECT t.d AS order_day, count(*)::BIGINT AS n_orders, coalesce(sum(order_amount), 0)::DOUBLE / count(*) AS naive_aov,
       avg(order_amount) FILTER (kept)::DOUBLE AS cleaned_aov, median(order_amount)::DOUBLE AS median_aov
FROM (SELECT DISTINCT d FROM o) t JOIN o ON o.d BETWEEN t.d - 29 AND t.d GROUP BY t.d
"""


def aov_change(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Why the average order value moved from one week to the next, shop by shop."""
    return ops.aov_change(_orders(spark, root, names))


AOV_CHANGE_SQL = """
WITH o AS (SELECT date_trunc('week', created_at)::DATE AS w, shop_id, order_amount AS a
           FROM shop_orders WHERE order_amount IS NOT NULL AND created_at IS NOT NULL),
t AS (SELECT w, count(*) AS n, avg(a) AS m FROM o GROUP BY w),
s AS (SELECT w, shop_id, count(*) AS n, avg(a) AS m FROM o GROUP BY w, shop_id),
k AS (SELECT w, shop_id FROM s UNION SELECT (w + 7)::DATE, shop_id FROM s)
SELECT k.w AS week_start, k.shop_id, coalesce(s.n, 0)::BIGINT AS n_orders, coalesce(b.n, 0)::BIGINT AS n_before,
       (coalesce(s.n, 0) / t.n - coalesce(b.n, 0) / p.n) * (coalesce(b.m, s.m) - p.m) AS mix_effect,
       coalesce(s.n / t.n * (s.m - b.m), 0)::DOUBLE AS value_effect
FROM k JOIN t ON t.w = k.w JOIN t p ON p.w = k.w - 7
LEFT JOIN s ON s.w = k.w AND s.shop_id IS NOT DISTINCT FROM k.shop_id
LEFT JOIN s b ON b.w = k.w - 7 AND b.shop_id IS NOT DISTINCT FROM k.shop_id
"""


def find_culprits(
    spark: SparkSession,
    root: str,
    names: TableNames | None = None,
    cleaned_path: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Find the shops and buyers that inflate the average order value, and clean the orders of them.

    The orders left without the culprits are written to ``cleaned_path``, the mean and
    median before and after to ``report_path``; both are new folders, under the
    shared folder by default.  Returns the culprits.
    """
    orders = _orders(spark, root, names)
    # A written table has a known size: few culprits are broadcast, so the orders stay where they are.
    culprits = materialize(ops.find_culprits(orders), work_path(spark, "culprits"))
    cleaned = materialize(ops.without_culprits(orders, culprits), cleaned_path or work_path(spark, "cleaned-orders"))
    report = ops.compare_order_values(orders, cleaned)
    report.write.mode("errorifexists").parquet(report_path or work_path(spark, "culprit-report"))
    return culprits


FIND_CULPRITS_SQL = """
WITH o AS (SELECT * FROM shop_orders WHERE order_amount IS NOT NULL AND shop_id IS NOT NULL),
m AS (SELECT shop_id, count(*) AS n, sum(order_amount) AS a, sum(order_amount) / count(*) AS mean,
             count(DISTINCT user_id) AS buyers FROM o GROUP BY shop_id),
f AS (SELECT quantile_cont(mean, 0.75) + 1.5 * (quantile_cont(mean, 0.75) - quantile_cont(mean, 0.25)) AS upper FROM m),
s AS (SELECT * FROM m, f WHERE mean > upper),
u AS (SELECT shop_id, user_id, count(*) AS n_orders, sum(order_amount) AS total_amount
      FROM o WHERE user_id IS NOT NULL GROUP BY shop_id, user_id),
r AS (SELECT s.*, u.user_id, n_orders, total_amount, row_number() OVER w AS k,
             n - sum(n_orders) OVER w AS n_left, a - sum(total_amount) OVER w AS a_left
      FROM u JOIN s USING (shop_id) WINDOW w AS (PARTITION BY shop_id ORDER BY total_amount DESC, user_id)),
c AS (SELECT shop_id, min(k) AS last FROM r WHERE n_left > 0 AND a_left / n_left <= upper GROUP BY shop_id, buyers
      HAVING min(k) * 2 <= buyers)
SELECT 'user' AS kind, shop_id, user_id, n_orders::BIGINT AS n_orders, total_amount::BIGINT AS total_amount
FROM r JOIN c USING (shop_id) WHERE k <= last
UNION ALL
SELECT 'shop', shop_id, NULL, n::BIGINT, a::BIGINT FROM s WHERE shop_id NOT IN (SELECT shop_id FROM c)
"""
