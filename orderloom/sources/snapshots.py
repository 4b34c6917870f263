"""JSON snapshots of raw orders, used to replay a load without querying the source again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.schemas import RAW_ORDERS
from orderloom.sources.files import HadoopFiles

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_snapshot(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write a new directory of JSON Lines files. An existing snapshot is never overwritten."""
    df.write.json(path, compression=compression, timestampFormat=_TIMESTAMP_FORMAT)


def read_snapshot(
    spark: SparkSession, path: str, schema: str | StructType = RAW_ORDERS
) -> DataFrame:
    """Read a snapshot directory or a single file containing a JSON array. Malformed records fail the read.

    A JSON array is not splittable and is read by one task, so that format is meant for small snapshots written by
    other tools.
    """
    is_array = (
        HadoopFiles(spark, path).is_file(path)
        and _read_first_character(spark, path) == "["
    )
    return spark.read.schema(schema).json(
        path, multiLine=is_array, mode="FAILFAST", timestampFormat=_TIMESTAMP_FORMAT
    )


def _read_first_character(spark: SparkSession, path: str) -> str | None:
    """Return the first non-whitespace character. The text reader decompresses the file and skips a byte-order mark."""
    rows = (
        spark.read.text(path)
        .selectExpr(r"regexp_substr(value, r'\S')")
        .dropna()
        .take(1)
    )
    return rows[0][0] if rows else None
