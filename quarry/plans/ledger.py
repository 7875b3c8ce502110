"""Ledger jobs over the landing listing and the processed-file ledger of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import ledger as ops
from quarry.sources.tables import TableNames, Tables


def json_list(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """One row per name recorded in each ledger write, with its position."""
    return ops.ledger_entries(Tables(spark, root, names).processed_files)


LEDGER_ENTRIES_SQL = """
WITH d AS (SELECT ledger_id, coalesce(from_json(file_names, '["VARCHAR"]'), []::VARCHAR[]) AS names
           FROM processed_files)
SELECT ledger_id, unnest(range(len(names)))::BIGINT AS position, unnest(names) AS file_name
FROM d WHERE len(names) > 0
"""

JSON_LIST_SQL = LEDGER_ENTRIES_SQL


def new_files(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Landing entries the ledger has never recorded; changes nothing."""
    t = Tables(spark, root, names)
    return ops.new_files(t.landing_files, t.processed_files)


NEW_FILES_SQL = f"""
WITH e AS ({LEDGER_ENTRIES_SQL})
SELECT DISTINCT file_name FROM landing_files
WHERE file_name NOT IN (SELECT file_name FROM e)
"""
