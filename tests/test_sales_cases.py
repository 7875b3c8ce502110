"""Small hand-built sales tables covering name matching, ties, unknown ids and quantities."""

import pytest

from quarry.operators import sales as ops


@pytest.fixture(scope="module")
def tables(spark):
    orders = spark.createDataFrame(
        [(1, 10, 1, 1), (2, 10, 2, 1), (3, 11, 3, 5), (4, 12, 4, None), (5, 13, 99, 6), (6, None, 5, 1), (7, 10, 6, 1)],
        "order_id long, customer_id long, employee_id long, shipper_id long",
    )
    shippers = spark.createDataFrame(
        [(1, "Speedy Express"), (5, "speedy express"), (6, "Speedy Express ")], "shipper_id long, shipper_name string"
    )
    employees = spark.createDataFrame(
        [(1, "Davolio"), (2, "Davolio"), (3, "Fuller"), (4, None), (5, "Fuller "), (6, None)],
        "employee_id long, last_name string",
    )
    customers = spark.createDataFrame(
        [(10, "Germany"), (11, "germany"), (12, "Germany"), (13, None)], "customer_id long, country string"
    )
    products = spark.createDataFrame(
        [(100, "Crab"), (101, "Crab"), (102, "Tofu"), (103, "tofu")], "product_id long, product_name string"
    )
    details = spark.createDataFrame(
        [(1, 100, 5), (1, 100, 5), (2, 101, 3), (2, 102, 13), (3, 102, 50), (4, 103, -2), (4, 103, None), (7, 999, 40)],
        "order_id long, product_id long, quantity long",
    )
    return orders, shippers, employees, customers, products, details


def test_shipper_name_is_exact(tables):
    orders, shippers, *_ = tables
    assert [tuple(r) for r in ops.orders_by_shipper(orders, shippers).collect()] == [("Speedy Express", 4)]
    assert [tuple(r) for r in ops.orders_by_shipper(orders, shippers, "Nobody").collect()] == [("Nobody", 0)]
    counts = {r.shipper_name: r.n_orders for r in ops.shipper_order_counts(orders, shippers).collect()}
    assert counts == {"Speedy Express": 4, "speedy express": 1, "Speedy Express ": 1}


def test_namesakes_merge_and_null_names_rank_last(tables):
    orders, _, employees, *_ = tables
    rows = [(r.last_name, r.num_orders, r.position) for r in ops.orders_by_employee(orders, employees).orderBy("position").collect()]
    assert rows == [("Davolio", 2, 1), (None, 2, 2), ("Fuller", 1, 3), ("Fuller ", 1, 4)]


def test_country_products_sum_every_detail_row(tables):
    orders, _, _, customers, products, details = tables
    rows = {r.product_name: (r.total_quantity, r.position) for r in ops.products_by_country(orders, details, customers, products).collect()}
    assert rows == {"Crab": (13, 1), "Tofu": (13, 2), "tofu": (-2, 3)}


def test_leaders_break_ties_on_the_smaller_name(tables):
    orders, _, employees, customers, products, details = tables
    got = {r.question: (r.group_name, r.metric) for r in ops.top_group(orders, employees, details, customers, products).collect()}
    assert got == {"employee": ("Davolio", 2), "product": ("Crab", 13)}


def test_top_product_for_every_country(tables):
    orders, _, _, customers, products, details = tables
    got = {r.country: (r.product_name, r.total_quantity) for r in ops.top_product_per_country(orders, details, customers, products).collect()}
    assert got == {"Germany": ("Crab", 13), "germany": ("Tofu", 50)}


def test_customer_cohorts(spark):
    import datetime as dt

    days = {1: (1, 31), 2: (2, 1), 3: (2, 28), 4: (1, 5), 5: (3, 9), 6: (1, 1)}
    customers = {1: 10, 2: 10, 3: 11, 4: 12, 5: 10, 6: None}
    orders = spark.createDataFrame([(o, customers[o], dt.datetime(2026, *d, 23)) for o, d in days.items()], "order_id long, customer_id long, order_date timestamp_ntz")
    lines = [(1, 1, 2), (1, 1, 2), (1, 2, 5), (2, 1, -1), (3, 3, 9), (3, 1, None), (6, 1, 50), (4, 9, 3)]
    details = spark.createDataFrame(lines, "order_id long, product_id long, quantity long")
    products = spark.createDataFrame([(1, 1.5), (2, 2.0), (3, None)], "product_id long, unit_price double")
    jan, feb, mar = (dt.date(2026, m, 1) for m in (1, 2, 3))
    assert {tuple(r) for r in ops.customer_cohorts(orders, details, products).collect()} == {
        (jan, jan, 2, 2, 2, 16.0), (jan, feb, 2, 1, 1, -1.5), (jan, mar, 2, 1, 1, 0.0), (feb, feb, 1, 1, 1, 0.0)
    }


def test_products_bought_together(spark):
    products = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "B"), (5, "D")], "product_id long, product_name string")
    lines = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 4), (3, 1), (4, 3), (4, 1), (5, 5), (5, 99)]
    details = spark.createDataFrame(lines, "order_id long, product_id long")
    got = {tuple(r) for r in ops.products_bought_together(details, products).collect()}
    assert got == {("A", "B", 2, 1.25), ("A", "C", 1, 1.25)}


def test_sales_lines_mark_what_they_lack(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    details = table([(1, 10, 1, 3), (2, 10, 9, 1), (3, 99, 1, None)], "order_detail_id long, order_id long, product_id long, quantity long")
    orders = table([(10, 1, None, 7)], "order_id long, customer_id long, employee_id long, shipper_id long").selectExpr(
        "*", "timestamp_ntz'2026-03-01' AS order_date"
    )
    got = {
        r.order_detail_id: (r.country, r.product_name, r.line_amount, list(r.unmatched))
        for r in ops.sales_lines(
            details,
            orders,
            table([(1, "Peru")], "customer_id long, country string"),
            table([(1, "Roe")], "employee_id long, last_name string"),
            table([(1, "Speedy")], "shipper_id long, shipper_name string"),
            table([(1, "Tea", 1.5)], "product_id long, product_name string, unit_price double"),
        ).collect()
    }
    assert got == {
        1: ("Peru", "Tea", 4.5, ["employee", "shipper"]),
        2: ("Peru", None, None, ["employee", "product", "shipper"]),
        3: (None, "Tea", None, ["customer", "employee", "order", "shipper"]),
    }
