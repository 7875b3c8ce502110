"""Reading the project's tables by name.

A table name is a path if it holds a slash.  Otherwise it resolves against
``<root>/<name>.parquet`` if a folder is given and has it, else against the
session catalog.  Table names are configuration: :class:`TableNames` holds the
defaults, and a job takes one so that a deployment can point it at its own
tables, or the next run at the tables that the last one wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the tables the jobs read from files.
SHOP_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_amount", T.LongType()),
        T.StructField("total_items", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

EXECUTION_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("script_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("execution_time", T.TimestampNTZType()),
        T.StructField("execution_duration", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)

RUN_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("script_id", T.LongType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

SCRIPT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("script_id", T.LongType()),
        T.StructField("script_name", T.StringType()),
        T.StructField("script_path", T.StringType()),
        T.StructField("dependencies", T.StringType()),
        T.StructField("sql_dependencies", T.StringType()),
        T.StructField("execution_status", T.StringType()),
        T.StructField("last_execution_time", T.TimestampNTZType()),
        T.StructField("execution_duration", T.LongType()),
    ]
)

LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

PROCESSED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("file_names", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TableNames:
    """Configured names of the tables a job reads."""

    shop_orders: str = "shop_orders"
    trade_orders: str = "trade_orders"
    order_details: str = "order_details"
    customers: str = "customers"
    shippers: str = "shippers"
    employees: str = "employees"
    products: str = "products"
    script_catalog: str = "script_catalog"
    execution_history: str = "execution_history"
    run_results: str = "run_results"
    landing_files: str = "landing_files"
    processed_files: str = "processed_files"


#: Schemas that jobs read their tables with, by key of :class:`TableNames`.
SCHEMAS = {
    "shop_orders": SHOP_ORDERS_SCHEMA,
    "execution_history": EXECUTION_HISTORY_SCHEMA,
    "run_results": RUN_RESULTS_SCHEMA,
    "script_catalog": SCRIPT_CATALOG_SCHEMA,
    "processed_files": PROCESSED_FILES_SCHEMA,
}


def table_path(name: str, root: str | None = None) -> str:
    """Where the table ``name`` lies: the name itself if it is a path, else a file of the folder ``root``."""
    return name if "/" in name or root is None else f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, name: str, root: str | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """Return the table called ``name``, with ``schema`` if it is read from files.

    A name that resolves to nothing raises instead of returning an empty frame.
    """
    found = None
    if root is not None or "/" in name:
        found = read_if_exists(spark, table_path(name, root), schema=schema)
    if found is None and "/" not in name and spark.catalog.tableExists(name):
        found = spark.table(name)
    if found is None:
        raise ValueError(f"no table named {name!r} in the folder {root!r} or the catalog")
    return found


def read_if_exists(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | str | None = None
) -> DataFrame | None:
    """The table stored at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.format(fmt)
    try:
        return (reader if schema is None else reader.schema(schema)).load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class Tables:
    """Tables of one folder (or the catalog), reached by their configured names."""

    def __init__(self, spark: SparkSession, root: str | None = None, names: TableNames | None = None):
        self.spark = spark
        self.root = root
        self.names = names or TableNames()

    def get(self, key: str) -> DataFrame:
        return read_table(self.spark, getattr(self.names, key), self.root, SCHEMAS.get(key))

    def __getattr__(self, key: str) -> DataFrame:
        if key.startswith("_") or key in ("spark", "root", "names"):
            raise AttributeError(key)
        if not hasattr(self.names, key):
            raise AttributeError(key)
        return self.get(key)
