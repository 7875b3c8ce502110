"""Column expressions for order statistics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The outliers the order analysis removes: a bulk buyer and an overpriced shop.
DEFAULT_EXCLUDED_USERS = (607,)
DEFAULT_EXCLUDED_SHOPS = (78,)

QUARTILES = (0.25, 0.5, 0.75)
# Tukey's rule: fences lie 1.5 inter-quartile ranges beyond the quartiles.
FENCE_FACTOR = 1.5


def _in(col: Column, values: Iterable) -> Column:
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(col.isin(values), F.lit(False))


def kept_after_exclusions(
    users: Iterable = DEFAULT_EXCLUDED_USERS,
    shops: Iterable = DEFAULT_EXCLUDED_SHOPS,
    user_col: str = "user_id",
    shop_col: str = "shop_id",
) -> Column:
    """True for rows that survive the exclusions; a NULL key never excludes a row."""
    return ~(_in(F.col(user_col), users) | _in(F.col(shop_col), shops))


def naive_average(sum_col: Column, rows_col: Column) -> Column:
    """Sum over all rows divided by the row count; NULL for no rows."""
    return F.try_divide(F.coalesce(sum_col, F.lit(0)).cast("double"), rows_col)


def fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - F.lit(FENCE_FACTOR) * iqr, q3 + F.lit(FENCE_FACTOR) * iqr
