"""Physical plans: filters and column pruning reach the scan, and no Python runs per row."""

import contextlib
import io
import os

import pytest

from quarry.plans import dependencies, orders


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_filter_reaches_scan(spark, root):
    plan = plan_of(orders.filter_equals(spark, root))
    assert "PushedFilters: [IsNotNull(shop_id), EqualTo(shop_id,78)]" in plan


def test_projection_prunes_columns(spark, root):
    plan = plan_of(orders.project_columns(spark, root))
    assert "ReadSchema: struct<shop_id:bigint,user_id:bigint,order_amount:bigint>" in plan


def test_country_filter_reaches_customer_scan(spark, root):
    from quarry.operators.sales import product_quantities
    from quarry.sources.tables import Tables

    t = Tables(spark, root)
    plan = plan_of(product_quantities(t.trade_orders, t.order_details, t.customers, t.products, "Germany"))
    assert "EqualTo(country,Germany)" in plan


def test_pending_filter_reaches_catalog_scan(spark, root):
    plan = plan_of(dependencies.pending_scripts(spark, root))
    assert "PushedFilters: [Not(EqualNullSafe(execution_status,SUCCESS))]" in plan


def test_top_orders_limits_groups_before_shuffle(spark, root):
    assert "WindowGroupLimit" in plan_of(orders.top_orders(spark, root))
