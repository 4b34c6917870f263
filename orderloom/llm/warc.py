"""Read and write pages as dictionary-compressed WARC archives.

Records are compressed individually to allow random access. To still exploit redundancy across pages, a Zstandard
dictionary is trained on a sample of the records and embedded in every archive.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched
from math import ceil

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    EXTENSION_FRAME_MAGIC,
    Capture,
    decode_record,
    encode_record,
    encode_frame_header,
    read_frames,
)
from orderloom.operators.joins import lookup_join
from orderloom.sources.files import HadoopFiles
from orderloom.sources.scratch import materialize

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 110 << 10
SAMPLE_RECORDS = 2000
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# A dictionary only benefits the start of a large record, and training requires a minimum number of samples.
_MAX_SAMPLE_BYTES = 128 << 10
_MIN_SAMPLES = 32
_RECORDS_PER_BATCH = 256
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime = UNKNOWN_TIME,
    revisit_from_bytes: int = 0,
    sample_records: int = SAMPLE_RECORDS,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
) -> None:
    """Write one record per row of `pages` to archives of about `archive_bytes` in the new directory `path`.

    The payload is `html` encoded as UTF-8, or empty if null. Payloads of at least `revisit_from_bytes` are
    deduplicated: the row with the lowest `page_id` becomes a response record and the others become revisit records.
    Duplicates of that row are also responses, and a row with a null ID is never referenced. URLs are percent-encoded
    as needed and default to `about:blank`. Other columns are ignored. The dictionary is trained on at most
    `sample_records` records.
    """
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = _build_captures(pages, revisit_from_bytes)
    dictionary = _train_dictionary(captures, pages.count(), sample_records, date)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in _build_archives(
            _encode_records(batches, date), dictionary, level, archive_bytes
        ):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    # The text writer preserves raw bytes, supports any file system, and commits exactly once despite task retries.
    archives = captures.mapInArrow(compress, "archive binary").select(
        F.col("archive").cast("string")
    )
    archives.write.options(maxRecordsPerFile=1, compression="none", lineSep="\n").text(
        path
    )
    files = HadoopFiles(pages.sparkSession, path)
    for name in files.names_in(path):
        if name.endswith(".txt"):
            files.rename(
                f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}{SUFFIX}"
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by `write_warc`, each with its `archive`, `offset` and compressed `length`.

    Every payload is verified against its digest, and a corrupt archive fails the read.
    """

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (*decode_record(record), archive_path, offset, length)
            for batch in batches
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            )
            for offset, length, record in read_frames(memoryview(content.as_buffer()))
        )
        for rows in batched(records, _RECORDS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), _RECORDS_SCHEMA)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return archives.select("path", "content").mapInArrow(
        decompress, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _build_captures(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Build rows with the `Capture` fields, finding duplicate payloads by digest to avoid shuffling them."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    rows = pages.select(F.col("page_id").cast("bigint"), "url", payload).withColumn(
        "digest", F.sha1("payload")
    )
    originals = (
        rows.where(F.length("payload") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(
            F.min("page_id").alias("first"),
            F.min_by("url", "page_id").alias("original_url"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    joined_df = lookup_join(rows, materialize(originals.drop("n")), ["digest"])
    return joined_df.withColumn("original_id", F.nullif("first", "page_id")).select(
        *Capture._fields
    )


def _train_dictionary(
    captures: DataFrame, row_count: int, sample_records: int, date: str
) -> bytes:
    sample_hash = F.xxhash64("page_id", "url")
    candidates = captures.where(
        F.pmod(sample_hash, F.lit(max(row_count, 1))) < sample_records
    )
    sample = (
        candidates.where(F.length("payload") <= _MAX_SAMPLE_BYTES)
        .orderBy(sample_hash)
        .limit(sample_records)
    )
    records = [
        encode_record(Capture(0, None, b"", None, None), date),
        *_encode_records(sample.toArrow().to_batches(), date),
    ]
    samples = records * ceil(_MIN_SAMPLES / len(records))
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8).as_bytes()


def _encode_records(batches: Iterable[pa.RecordBatch], date: str) -> Iterator[bytes]:
    for batch in batches:
        for fields in zip(*(column.to_pylist() for column in batch.columns)):
            yield encode_record(Capture(*fields), date)


def _build_archives(
    records: Iterator[bytes], dictionary: bytes, level: int, archive_bytes: int
) -> Iterator[bytearray]:
    """Yield archives ending in a skippable frame header. The text writer's trailing newline completes that frame."""
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    for first_record in records:
        archive = bytearray(
            encode_frame_header(DICTIONARY_FRAME_MAGIC, len(dictionary)) + dictionary
        )
        archive += compressor.compress(first_record)
        while len(archive) < archive_bytes and (record := next(records, None)):
            archive += compressor.compress(record)
        yield archive + encode_frame_header(EXTENSION_FRAME_MAGIC, 1)
