"""Input columns and intermediate tables shared by the operators of this package.

Intermediate tables are written under the shared folder that the session names
in ``spark.checkpoint.dir``, so that a lost executor costs no finished step.
Each is deleted by the run that wrote it as soon as nothing reads it any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize, work_path

#: Rows without an id are processed like all others and sort after every id.
NO_ID = (1 << 63) - 1


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def row_id(column: str = "doc_id") -> Column:
    """The id as a long that is never NULL."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``id`` (see :func:`row_id`) and ``text`` (NULL as ''), whatever else the table holds."""
    return documents.select(
        row_id(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )


def numbered(table: DataFrame, scratch: Scratch) -> DataFrame:
    """``table``, written with a number ``row`` for each row that no other row has.

    Ids may be missing or shared by different texts, so rows are joined by this
    number.  It is written, since a second read of the input could number anew.
    """
    return scratch.write(table.withColumn("row", F.monotonically_increasing_id()))


def records(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """The whole rows of ``documents`` as structs ``record``, with ``id`` and ``row`` (see :func:`numbered`)."""
    record = F.struct(*documents.columns).alias("record")
    return numbered(documents.select(record, row_id().alias("id")), scratch)


def word_pieces(documents: DataFrame, margin: int) -> DataFrame:
    """The ``words`` of every ``row`` in pieces of bounded size: ``row``, ``start``, ``stop``, ``first`` and ``part``.

    A piece stands for the words from ``start`` up to ``stop``.  Its ``part`` begins at
    word ``first`` and also holds ``margin`` words on both sides, as far as there are
    any.  Rows per word can then carry what stands around them instead of whole texts.
    """
    step = 2 * margin

    def first(start: Column) -> Column:
        return F.greatest(start - margin, F.lit(0))

    pieces = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step)),
        lambda start: F.struct(
            start.alias("start"),
            (start + step).alias("stop"),
            first(start).alias("first"),
            F.slice("words", first(start) + 1, start + step + margin - first(start)).alias("part"),
        ),
    )
    return documents.select("row", F.explode(pieces).alias("piece")).select("row", "piece.*")


def own_id(column: str = "id") -> Column:
    """Undo :func:`row_id`: the id as the table had it."""
    return F.when(F.col(column) != NO_ID, F.col(column))


class Scratch:
    """Tables written during one run of an operator."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.label = label
        self._paths: dict[int, str] = {}

    def write(self, df: DataFrame, **options) -> DataFrame:
        """Write ``df`` once, with Parquet ``options`` if any, and return the written table."""
        path = work_path(self.spark, self.label)
        table = materialize(df, path, **options)
        self._paths[id(table)] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote."""
        for table in tables:
            jvm = self.spark._jvm
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
