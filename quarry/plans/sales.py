"""Sales-report jobs over the trading company's six tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import sales as ops
from quarry.session import materialize, work_path
from quarry.sources.tables import TableNames, Tables


def orders_by_shipper(
    spark: SparkSession, root: str, name: str = "Speedy Express", names: TableNames | None = None
) -> DataFrame:
    """Orders shipped by the shipper named exactly ``name``."""
    t = Tables(spark, root, names)
    return ops.orders_by_shipper(t.trade_orders, t.shippers, name)


ORDERS_BY_SHIPPER_SQL = """
SELECT 'Speedy Express' AS shipper_name, count(o.order_id)::BIGINT AS n_orders
FROM trade_orders o JOIN shippers s ON o.shipper_id = s.shipper_id
WHERE s.shipper_name = 'Speedy Express'
"""


def shipper_order_counts(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Orders per shipper name."""
    t = Tables(spark, root, names)
    return ops.shipper_order_counts(t.trade_orders, t.shippers)


SHIPPER_ORDER_COUNTS_SQL = """
SELECT s.shipper_name, count(*)::BIGINT AS n_orders
FROM trade_orders o JOIN shippers s ON o.shipper_id = s.shipper_id
GROUP BY s.shipper_name
"""


def orders_by_employee(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Orders per employee last name, most first."""
    t = Tables(spark, root, names)
    return ops.orders_by_employee(t.trade_orders, t.employees)


ORDERS_BY_EMPLOYEE_SQL = """
SELECT last_name, num_orders,
       row_number() OVER (ORDER BY num_orders DESC, last_name ASC NULLS LAST)::BIGINT AS position
FROM (SELECT e.last_name, count(*)::BIGINT AS num_orders
      FROM trade_orders o JOIN employees e ON o.employee_id = e.employee_id
      GROUP BY e.last_name) g
"""


def products_by_country(
    spark: SparkSession, root: str, country: str = "Germany", names: TableNames | None = None
) -> DataFrame:
    """Total quantity per product name for one country's customers, most first."""
    t = Tables(spark, root, names)
    return ops.products_by_country(t.trade_orders, t.order_details, t.customers, t.products, country)


_GERMAN_PRODUCTS_SQL = """
SELECT p.product_name, sum(d.quantity)::BIGINT AS total_quantity
FROM trade_orders o
JOIN order_details d ON o.order_id = d.order_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN products p ON d.product_id = p.product_id
WHERE c.country = 'Germany'
GROUP BY p.product_name
"""

PRODUCTS_BY_COUNTRY_SQL = f"""
SELECT product_name, total_quantity,
       row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, product_name ASC NULLS LAST)::BIGINT AS position
FROM ({_GERMAN_PRODUCTS_SQL}) g
"""


def top_group(spark: SparkSession, root: str, country: str = "Germany", names: TableNames | None = None) -> DataFrame:
    """The employee name with most orders and the product most ordered in a country."""
    t = Tables(spark, root, names)
    return ops.top_group(t.trade_orders, t.employees, t.order_details, t.customers, t.products, country)


_TOP_EMPLOYEE_SQL = """
SELECT e.last_name AS group_name, count(*)::BIGINT AS metric
FROM trade_orders o JOIN employees e ON o.employee_id = e.employee_id
GROUP BY e.last_name ORDER BY metric DESC NULLS LAST, group_name ASC NULLS LAST LIMIT 1
"""

_TOP_PRODUCT_SQL = f"""
SELECT product_name AS group_name, total_quantity AS metric FROM ({_GERMAN_PRODUCTS_SQL}) g
ORDER BY metric DESC NULLS LAST, group_name ASC NULLS LAST LIMIT 1
"""

TOP_GROUP_SQL = f"""
SELECT 'employee' AS question, * FROM ({_TOP_EMPLOYEE_SQL}) a
UNION ALL
SELECT 'product' AS question, * FROM ({_TOP_PRODUCT_SQL}) b
"""


def sales_questions(
    spark: SparkSession,
    root: str,
    names: TableNames | None = None,
    report_path: str | None = None,
    shipper_name: str = "Speedy Express",
    country: str = "Germany",
) -> DataFrame:
    """Answer the three sales questions in one job and write them as a report table.

    The six tables are read by their configured names; the report is written
    as Parquet to ``report_path`` (a new folder under the shared folder by
    default) and returned as read back from there.
    """
    t = Tables(spark, root, names)
    answers = ops.sales_questions(
        t.trade_orders, t.shippers, t.employees, t.order_details, t.customers, t.products, shipper_name, country
    )
    path = report_path or work_path(spark, "sales-report")
    answers.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


SALES_QUESTIONS_SQL = f"""
SELECT 'speedy_express_orders' AS question, shipper_name AS answer_name, n_orders AS answer_value
FROM ({ORDERS_BY_SHIPPER_SQL}) s
UNION ALL SELECT 'top_employee', * FROM ({_TOP_EMPLOYEE_SQL}) a
UNION ALL SELECT 'top_product_germany', * FROM ({_TOP_PRODUCT_SQL}) b
"""


def top_product_per_country(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """The most-ordered product name of every customer country."""
    t = Tables(spark, root, names)
    return ops.top_product_per_country(t.trade_orders, t.order_details, t.customers, t.products)


TOP_PRODUCT_PER_COUNTRY_SQL = """
WITH g AS (
  SELECT c.country, p.product_name, sum(d.quantity)::BIGINT AS total_quantity
  FROM trade_orders o
  JOIN order_details d ON o.order_id = d.order_id
  JOIN customers c ON o.customer_id = c.customer_id
  JOIN products p ON d.product_id = p.product_id
  WHERE c.country IS NOT NULL
  GROUP BY c.country, p.product_name)
SELECT country, product_name, total_quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_quantity DESC, product_name) AS k
  FROM g WHERE total_quantity IS NOT NULL) r
WHERE k = 1
"""


def products_bought_together(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Products that customers order together, and how much more often than chance."""
    t = Tables(spark, root, names)
    return ops.products_bought_together(t.order_details, t.products)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_name FROM order_details JOIN products USING (product_id)),
s AS (SELECT product_name, count(*) AS n FROM h GROUP BY product_name),
p AS (SELECT a.product_name AS product_a, b.product_name AS product_b, count(*)::BIGINT AS n_orders
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_name < b.product_name GROUP BY ALL)
SELECT p.*, n_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM h) / (a.n * b.n) AS lift
FROM p JOIN s a ON a.product_name = product_a JOIN s b ON b.product_name = product_b
"""


def sales_lines(
    spark: SparkSession, root: str, output_path: str | None = None, names: TableNames | None = None
) -> DataFrame:
    """Write the joined sales table, one row per order line, to ``output_path`` (a new folder by default)."""
    t = Tables(spark, root, names)
    lines = ops.sales_lines(t.order_details, t.trade_orders, t.customers, t.employees, t.shippers, t.products)
    return materialize(lines, output_path or work_path(spark, "sales-lines"))


SALES_LINES_SQL = """
SELECT d.order_detail_id, d.order_id, o.order_date, c.country, e.last_name, s.shipper_name, p.product_name, d.quantity,
       (d.quantity * p.unit_price)::DOUBLE AS line_amount,
       list_filter([CASE WHEN c.customer_id IS NULL THEN 'customer' END, CASE WHEN e.employee_id IS NULL THEN 'employee' END,
                    CASE WHEN o.order_id IS NULL THEN 'order' END, CASE WHEN p.product_id IS NULL THEN 'product' END,
                    CASE WHEN s.shipper_id IS NULL THEN 'shipper' END], lambda x: x IS NOT NULL) AS unmatched
FROM order_details d LEFT JOIN trade_orders o USING (order_id) LEFT JOIN customers c USING (customer_id)
LEFT JOIN employees e USING (employee_id) LEFT JOIN shippers s USING (shipper_id) LEFT JOIN products p USING (product_id)
"""


def customer_cohorts(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Customers by the month of their first order: who comes back later, and what they spend."""
    t = Tables(spark, root, names)
    return ops.customer_cohorts(t.trade_orders, t.order_details, t.products)


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT order_id, customer_id, date_trunc('month', order_date)::DATE AS order_month,
                  min(date_trunc('month', order_date)::DATE) OVER (PARTITION BY customer_id) AS cohort_month
           FROM trade_orders WHERE customer_id IS NOT NULL),
r AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM order_details JOIN products USING (product_id) GROUP BY order_id),
s AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM o GROUP BY cohort_month)
SELECT cohort_month, order_month, cohort_size::BIGINT AS cohort_size, count(DISTINCT customer_id)::BIGINT AS n_customers,
       count(*)::BIGINT AS n_orders, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM o LEFT JOIN r USING (order_id) JOIN s USING (cohort_month) GROUP BY cohort_month, order_month, cohort_size
"""
