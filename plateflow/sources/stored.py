"""A stored result that is replaced as a whole and never seen half written.

The result has two folders. A new version is written to the one not in use;
then a small file that names the folder in use is exchanged in a single step.
If a job stops before that step, the old version still holds; if it stops
after it, the new one does. No more than two versions are ever kept.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOLDERS = ("one", "two")


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows below ``path``; none if nothing has been written there yet. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def in_use(spark: SparkSession, path: str) -> tuple[str | None, int]:
    """The folder in use below ``path`` and the number its version was given; (None, -1) before the first one."""
    named = read_text(spark, f"{path}/in_use")
    if named is None:
        return None, -1
    folder, number = named.split()
    return f"{path}/{folder}", int(number)


def current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the current version below ``path``; none before the first one."""
    folder, _ = in_use(spark, path)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)


def replace(rows: DataFrame, path: str, number: int = 0) -> str:
    """Make ``rows`` the current version below ``path``; they may be made from the version before. Returns its folder."""
    before, _ = in_use(rows.sparkSession, path)
    folder = next(name for name in FOLDERS if before != f"{path}/{name}")
    rows.write.mode("overwrite").parquet(f"{path}/{folder}")
    exchange_text(rows.sparkSession, f"{path}/in_use", f"{folder} {number}")
    return f"{path}/{folder}"


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def read_text(spark: SparkSession, path: str) -> str | None:
    """The first line of a small file on the cluster's storage; None if there is no such file."""
    where, files = _located(spark, path)
    if not files.exists(where):
        return None
    stream = files.open(where)
    try:
        return stream.readLine()
    finally:
        stream.close()


def exchange_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file beside ``path``, then rename it over ``path``, so that readers see the old text or the new."""
    where, files = _located(spark, path)
    fresh, _ = _located(spark, f"{path}.new")
    stream = files.create(fresh, True)
    stream.writeBytes(text + "\n")
    stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(fresh), files.makeQualified(where), how)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    where, files = _located(spark, path)
    files.delete(where, True)
