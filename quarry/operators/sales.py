"""Sales questions over a trading company's orders and its four dimensions.

The fact tables (orders, order details) grow with the business; shippers,
employees and products are small.  Each question therefore aggregates the
facts by the dimension's id first, so the map-side partial aggregation
shrinks the facts to one row per id and task before anything is shuffled, and
only then joins the dimension and regroups by its name.  Names are compared
exactly, and namesakes merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import with_position
from quarry.session import checkpoint


def orders_per(orders: DataFrame, key: str) -> DataFrame:
    """Order count per non-NULL ``key`` of the orders table."""
    return orders.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_orders"))


def orders_by_shipper(orders: DataFrame, shippers: DataFrame, name: str = "Speedy Express") -> DataFrame:
    """The number of orders shipped by shippers named exactly ``name``; 0 if none."""
    ids = shippers.where(F.col("shipper_name") == F.lit(name)).select("shipper_id")
    counted = orders_per(orders, "shipper_id").join(ids, "shipper_id")
    return counted.agg(F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("n_orders")).select(
        F.lit(name).alias("shipper_name"), "n_orders"
    )


def shipper_order_counts(orders: DataFrame, shippers: DataFrame) -> DataFrame:
    """Orders per shipper name, for every shipper name with orders."""
    counted = orders_per(orders, "shipper_id").join(shippers.select("shipper_id", "shipper_name"), "shipper_id")
    return counted.groupBy("shipper_name").agg(F.sum("_orders").cast("long").alias("n_orders"))


def employee_order_counts(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders per employee last name (NULL names form one group)."""
    counted = orders_per(orders, "employee_id").join(employees.select("employee_id", "last_name"), "employee_id")
    return counted.groupBy("last_name").agg(F.sum("_orders").cast("long").alias("num_orders"))


def orders_by_employee(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee last names by order count, most first, numbered by ``position``."""
    groups = employee_order_counts(orders, employees)
    order = [F.col("num_orders").desc(), F.col("last_name").asc_nulls_last()]
    return with_position(groups, order).select("last_name", "num_orders", "position")


def product_quantities(
    orders: DataFrame,
    details: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    country: str | None = None,
) -> DataFrame:
    """Summed quantity per (country, product name), optionally for one country.

    Customers and products are unique on their ids and orders on order id, so
    the joins to them never repeat a detail row.
    """
    cust = customers.where(F.col("customer_id").isNotNull())
    if country is not None:
        cust = cust.where(F.col("country") == F.lit(country))
    order_country = orders.select("order_id", "customer_id").join(
        cust.select("customer_id", "country"), "customer_id"
    )
    lines = details.select("order_id", "product_id", "quantity").join(
        order_country.select("order_id", "country"), "order_id"
    )
    per_id = lines.groupBy("country", "product_id").agg(F.sum("quantity").alias("_qty"))
    named = per_id.join(products.select("product_id", "product_name"), "product_id")
    return named.groupBy("country", "product_name").agg(F.sum("_qty").cast("long").alias("total_quantity"))


def products_by_country(
    orders: DataFrame,
    details: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    country: str = "Germany",
) -> DataFrame:
    """Total quantity per product name for one country, most first, with ``position``."""
    totals = product_quantities(orders, details, customers, products, country).drop("country")
    order = [F.col("total_quantity").desc_nulls_last(), F.col("product_name").asc_nulls_last()]
    return with_position(totals, order).select("product_name", "total_quantity", "position")


def _leader(groups: DataFrame, name: Column, metric: Column) -> DataFrame:
    """The single group with the largest metric; ties to the smaller name, NULLs lose."""
    return groups.orderBy(metric.desc_nulls_last(), name.asc_nulls_last()).limit(1)


def top_group(
    orders: DataFrame,
    employees: DataFrame,
    details: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    country: str = "Germany",
) -> DataFrame:
    """Leaders of the employee order counts and of one country's product quantities.

    Always two rows; a question without any orders has NULL for its answer.
    """
    emp = _leader(employee_order_counts(orders, employees), F.col("last_name"), F.col("num_orders")).select(
        F.lit("employee").alias("question"), F.col("last_name").alias("group_name"), F.col("num_orders").alias("metric")
    )
    prod = product_quantities(orders, details, customers, products, country)
    prod = _leader(prod, F.col("product_name"), F.col("total_quantity")).select(
        F.lit("product").alias("question"),
        F.col("product_name").alias("group_name"),
        F.col("total_quantity").alias("metric"),
    )
    asked = orders.sparkSession.createDataFrame([("employee",), ("product",)], "question string")
    return asked.join(emp.unionByName(prod), "question", "left")


def sales_questions(
    orders: DataFrame,
    shippers: DataFrame,
    employees: DataFrame,
    details: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    shipper_name: str = "Speedy Express",
    country: str = "Germany",
) -> DataFrame:
    """The three sales questions as rows of (question, answer_name, answer_value)."""
    ship = orders_by_shipper(orders, shippers, shipper_name).select(
        F.lit("speedy_express_orders").alias("question"),
        F.col("shipper_name").alias("answer_name"),
        F.col("n_orders").alias("answer_value"),
    )
    leaders = top_group(orders, employees, details, customers, products, country)
    rename = F.when(F.col("question") == "employee", F.lit("top_employee")).otherwise(F.lit("top_product_germany"))
    rest = leaders.select(
        rename.alias("question"), F.col("group_name").alias("answer_name"), F.col("metric").alias("answer_value")
    )
    return ship.unionByName(rest)


def top_product_per_country(
    orders: DataFrame, details: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """For every non-NULL country, the product name with the largest total quantity.

    The winner per country is a plain aggregate: the minimum of
    (-total, name) picks the largest total and, among equals, the smaller name.
    """
    totals = product_quantities(orders, details, customers, products).where(
        F.col("country").isNotNull() & F.col("total_quantity").isNotNull()
    )
    best = totals.groupBy("country").agg(
        F.min(F.struct((-F.col("total_quantity")).alias("k"), F.col("product_name").alias("n"))).alias("_best")
    )
    return best.select(
        "country",
        F.col("_best.n").alias("product_name"),
        (-F.col("_best.k")).cast("long").alias("total_quantity"),
    )


def products_bought_together(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of product names that orders hold together, with how much more often than chance.

    Orders with the same set of names are counted first, so a common basket is
    paired once, not once per order.
    """
    named = order_details.join(products.select("product_id", "product_name"), "product_id")
    baskets = named.groupBy("order_id").agg(F.sort_array(F.collect_set("product_name")).alias("names"))
    counts = checkpoint(baskets.groupBy("names").agg(F.count(F.lit(1)).alias("n")))
    single = counts.select(F.explode("names").alias("name"), "n").groupBy("name").agg(F.sum("n").alias("total"))
    firsts = counts.select("names", "n", F.posexplode("names").alias("at", "product_a"))
    later = F.slice("names", F.col("at") + 2, F.size("names"))
    pairs = firsts.select("product_a", F.explode(later).alias("product_b"), "n")
    together = pairs.groupBy("product_a", "product_b").agg(F.sum("n").alias("n_orders"))
    a, b = (single.select(F.col("name").alias(f"product_{x}"), F.col("total").alias(f"_{x}")) for x in "ab")
    lift = F.col("n_orders").cast("double") * counts.agg(F.sum("n")).scalar() / (F.col("_a").cast("double") * F.col("_b"))
    return together.join(a, "product_a").join(b, "product_b").select("product_a", "product_b", "n_orders", lift.alias("lift"))


def sales_lines(
    order_details: DataFrame, orders: DataFrame, customers: DataFrame, employees: DataFrame, shippers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Every order line with its order, customer, employee, shipper and product, as far as they exist.

    ``unmatched`` names the partners a line lacks; no line is dropped or repeated.
    """

    def partner(table: DataFrame, key: str, *columns: str) -> DataFrame:
        return table.select(key, *columns, F.lit(True).alias("_" + key))

    headed = (
        orders.select("order_id", "order_date", "customer_id", "employee_id", "shipper_id", F.lit(True).alias("_order_id"))
        .join(partner(customers, "customer_id", "country"), "customer_id", "left")
        .join(partner(employees, "employee_id", "last_name"), "employee_id", "left")
        .join(partner(shippers, "shipper_id", "shipper_name"), "shipper_id", "left")
    )
    lines = order_details.join(headed, "order_id", "left").join(
        partner(products, "product_id", "product_name", "unit_price"), "product_id", "left"
    )
    kinds = ("customer", "employee", "order", "product", "shipper")
    missing = F.array_compact(F.array(*(F.when(F.col(f"_{kind}_id").isNull(), F.lit(kind)) for kind in kinds)))
    return lines.select(
        "order_detail_id", "order_id", "order_date", "country", "last_name", "shipper_name", "product_name", "quantity",
        (F.col("quantity") * F.col("unit_price")).alias("line_amount"), missing.alias("unmatched"),
    )


def customer_cohorts(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and what they ordered in each later month.

    Returns ``cohort_month``, ``order_month``, ``cohort_size``, ``n_customers``,
    ``n_orders`` and ``revenue`` (quantity times unit price; lines without a
    quantity, product or price add nothing).  Lines are added up per order, and
    orders per customer and month, before they meet the cohorts.
    """
    value = F.col("quantity") * F.col("unit_price")
    revenue = details.join(products.select("product_id", "unit_price"), "product_id").groupBy("order_id").agg(
        F.sum(value).alias("revenue")
    )
    month = F.trunc(F.col("order_date").cast("date"), "month").alias("order_month")
    monthly = (
        orders.where(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id", month)
        .join(revenue, "order_id", "left")
        .groupBy("customer_id", "order_month")
        .agg(F.count("*").alias("n_orders"), F.sum("revenue").alias("revenue"))
    )
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohorts = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", "order_month")
        .agg(F.count("*").alias("n_customers"), F.sum("n_orders").alias("n_orders"), F.sum("revenue").alias("revenue"))
    )
    # All customers of a cohort ordered in its first month.
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("n_customers")))
    return cohorts.select(
        "cohort_month", "order_month", size.over(Window.partitionBy("cohort_month")).alias("cohort_size"),
        "n_customers", "n_orders", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
