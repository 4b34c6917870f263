"""Read input tables by name. A location contains `<table>.parquet` files or directories, published tables, or both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.errors import MissingTableError
from orderloom.schemas import TABLES
from orderloom.sources.files import HadoopFiles
from orderloom.sources.warehouse import Snapshot

# Spark does not create input splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Minimum compressed input size that justifies a separate task.
_MIN_TASK_BYTES = 128 * 1024


def has_table(spark: SparkSession, location: str, table: str) -> bool:
    return HadoopFiles(spark, location).exists(_path(location, table)) or Snapshot(
        spark, location
    ).has(table)


def read_table(
    spark: SparkSession, location: str, table: str, spread: bool = False
) -> DataFrame:
    """Read a table with exactly its declared schema. A published table takes precedence over plain files.

    Set `spread` before expensive per-row work to repartition files that are too small to give every core a split.
    It never causes a shuffle of larger inputs.
    """
    snapshot = Snapshot(spark, location)
    if snapshot.has(table):
        return snapshot.read(table).to(StructType.fromDDL(TABLES[table]))
    fs = HadoopFiles(spark, location)
    path = _path(location, table)
    if not fs.exists(path):
        raise MissingTableError(
            f"{location} holds neither a published {table} nor {table}.parquet"
        )
    df = spark.read.schema(TABLES[table]).parquet(path)
    if spread:
        size_bytes = fs.size(path)
        num_cores = spark.sparkContext.defaultParallelism
        num_splits = max(size_bytes // _MIN_SPLIT_BYTES, 1)
        num_tasks = min(size_bytes // _MIN_TASK_BYTES, num_cores)
        if num_tasks > 2 * num_splits:
            return df.repartition(num_tasks, "_metadata.row_index")
    return df


def read_with_merged_schema(
    spark: SparkSession, location: str, table: str
) -> DataFrame:
    """Read a table with the merged schema of all its files, including undeclared columns."""
    if not has_table(spark, location, table):
        raise MissingTableError(
            f"{location} holds neither a published {table} nor {table}.parquet"
        )
    snapshot = Snapshot(spark, location)
    paths = snapshot.folders(table) if snapshot.has(table) else [_path(location, table)]
    return snapshot.without_withdrawn(
        table, spark.read.option("mergeSchema", True).parquet(*paths)
    )


def stream_table(
    spark: SparkSession, location: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an append-only table as a file stream with its declared schema."""
    reader = spark.readStream.schema(TABLES[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = _path(location, table)
    if HadoopFiles(spark, location).is_file(path):
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        path = f"{location}/{{{table}.parquet}}"
    return reader.parquet(path)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    return spark.read.schema(schema).parquet()


def _path(location: str, table: str) -> str:
    return f"{location}/{table}.parquet"
