"""Helpers shared by the corpus operators: stored tables, packed rows, ranks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import fresh_folder

# While this is on, the shuffle files of a finished query are deleted.
FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage, survives lost executors and gives the planner the
    table's true size, from which it picks broadcast or shuffle joins. The shuffle
    files behind the table are of no more use then, so Spark deletes them at once.
    """
    conf, path = df.sparkSession.conf, fresh_folder(df.sparkSession, name)
    before = conf.get(FREE_SHUFFLE_FILES, "false")
    conf.set(FREE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLE_FILES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str = "number") -> DataFrame:
    """``df`` with a number of its own for every row, the same on each reading.

    Files do not change, so the row of a whole table is known by its file and its
    place there. Other rows, such as those of a join or a filter, are stored first.
    """
    file, place = F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place")
    try:
        places = df.select(file, place)
    except AnalysisException:
        return numbered(stored(df, "rows"), name)
    files = stored(places.groupBy("_file").agg(F.max("_place").alias("last"), F.count(F.lit(1)).alias("rows"),
                                               F.sum("_place").alias("places")), "files")
    if not files.where("rows <> last + 1 or places <> last * (last + 1) div 2").isEmpty():
        return numbered(stored(df, "rows"), name)
    before = Window.partitionBy(F.lit(0)).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_first"))  # a row per file
    return df.select("*", file, place).join(files, "_file").select(*df.columns, (F.col("_first") + F.col("_place")).alias(name))


def packed(df: DataFrame) -> DataFrame:
    """All columns in one struct ``row``, so that no name an operator adds on
    its way can clash with a column of the input."""
    return df.select(F.struct("*").alias("row"))


def unpacked(df: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """The packed ``columns`` followed by ``added``, which replace namesakes."""
    names = {a.lower() for a in added}
    kept = [F.col("row").getField(c).alias(c) for c in columns if c.lower() not in names]
    return df.select(*kept, *[c.alias(a) for a, c in added.items()])


def group_key(column: Column) -> Column:
    """A text that is never null and differs for null and every value."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("null"))


def seeded_hash(seed: int, *columns: Column) -> Column:
    """A non-negative 63-bit hash of the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def seeded_share(seed: int, *columns: Column) -> Column:
    """A reproducible number in [0, 1), evenly spread over the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def rank_in_slices(df: DataFrame, group: str | None, slice_no: Column, order: list[Column],
                   rank: str, total: str | None = None) -> DataFrame:
    """Rank rows from 0 within each group without one task seeing a whole group.

    ``slice_no`` must rise with ``order`` and spread each group's rows evenly.
    Rows are numbered within their slice, and the sizes of the lower slices are
    added. With about as many slices as rows in a slice, no task handles more
    than the square root of the largest group, however large that is.
    """
    keys = ([group] if group else []) + ["_slice"]
    rows = df.withColumn("_slice", slice_no)
    whole = Window.partitionBy(*([group] if group else [F.lit(0)]))
    before = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).select(
        *keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
        *([F.sum("_rows").over(whole).alias(total)] if total else []))
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (rows.join(sizes, keys).withColumn(rank, F.col("_before") + number - 1)
            .drop("_slice", "_before"))
