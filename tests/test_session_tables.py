"""Table lookup by name and the shared working folder."""

import os

import pytest

from quarry.session import checkpoint_root, materialize, work_path
from quarry.sources.tables import TableNames, Tables, read_table


def test_unknown_table_name_is_an_error(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    with pytest.raises(ValueError):
        read_table(spark, "no_such_table", root)


def test_given_folder_wins_over_a_view_of_the_same_name(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    spark.createDataFrame([(1,)], "x long").createOrReplaceTempView("shippers")
    assert "shipper_name" in Tables(spark, root).shippers.columns
    assert Tables(spark).shippers.columns == ["x"]
    spark.catalog.dropTempView("shippers")


def test_view_is_used_where_the_folder_lacks_the_table(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    spark.createDataFrame([(1,)], "x long").createOrReplaceTempView("renamed_catalog")
    t = Tables(spark, root, TableNames(script_catalog="renamed_catalog"))
    assert t.script_catalog.columns == ["x"]
    spark.catalog.dropTempView("renamed_catalog")


def test_table_scan_keeps_every_row_and_column(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    direct = spark.read.parquet(os.path.join(root, "script_catalog.parquet"))
    scanned = read_table(spark, "script_catalog", root)
    assert scanned.schema == direct.schema and scanned.count() == direct.count()


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured is not None:
        assert root == configured
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))
    df = materialize(spark.range(3), a)
    assert df.count() == 3
