"""Parallel reader for an order endpoint that paginates by row range.

The endpoint must return rows in a stable order. The row count is determined with a few single-row requests. Pages are
then fetched by parallel tasks and validated against their expected sizes.
"""

import json
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import PageError
from orderloom.search import count_present
from orderloom.sources.pages import explode_pages, summarise_pages
from orderloom.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SIZE = 1000

# Takes an inclusive, zero-based row range and returns the HTTP status and the response body (a JSON array).
Transport = Callable[[int, int], tuple[int, str]]

_RANGE_NOT_SATISFIABLE = 416
_MAX_ROW_COUNT = 2**48
_ORDERS_PER_ROW_GROUP = 16_000


@dataclass(frozen=True)
class HttpTransport:
    """Requests rows with a `Range` header. `url` should specify the sort order; pass credentials in `headers`."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def __call__(self, first_row: int, last_row: int) -> tuple[int, str]:
        headers = {
            **self.headers,
            "Range-Unit": "items",
            "Range": f"{first_row}-{last_row}",
        }
        status, body = http_get(self.url, headers, self.timeout_seconds)
        return (200, "[]") if status == _RANGE_NOT_SATISFIABLE else (status, body)


def http_get(
    url: str, headers: Mapping[str, str], timeout_seconds: float = 60
) -> tuple[int, str]:
    """Send a GET request and return the status and body, or the status and reason for an HTTP error.

    Raises `OSError` if no response is received.
    """
    try:
        with urlopen(
            Request(url, headers=dict(headers)), timeout=timeout_seconds
        ) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, str(error.reason)


def fetch_pages(
    spark: SparkSession,
    transport: Transport,
    source_id: int = 0,
    page_size: int = PAGE_SIZE,
    readers: int | None = None,
) -> DataFrame:
    """Fetch all pages through the first partial or empty one, and return them with the `order_pages` schema.

    At most `readers` requests run concurrently. Responses are materialized, so using the result does not call the
    endpoint again. Raises `PageError` if a page fails or has an unexpected row count, for example when the server
    caps the page size or the export changes during the fetch.
    """
    num_full_pages, remainder = divmod(
        count_present(lambda row: _has_row(transport, row)), page_size
    )
    num_partitions = min(
        readers or spark.sparkContext.defaultParallelism, num_full_pages + 1
    )

    def request_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"page_no": pa.int32(), "http_status": pa.int32(), "body": pa.string()}
        )
        for batch in batches:
            for page_no in batch["id"].to_pylist():
                status, body = transport(
                    page_no * page_size, (page_no + 1) * page_size - 1
                )
                yield pa.record_batch([[page_no], [status], [body]], schema)

    responses_df = spark.range(
        0, num_full_pages + 1, numPartitions=num_partitions
    ).mapInArrow(request_pages, "page_no int, http_status int, body string")
    pages_df = materialize(
        responses_df.select(
            F.lit(source_id).cast("bigint").alias("source_id"),
            F.lit(datetime.now(UTC)).alias("fetched_at"),
            "page_no",
            F.lit(page_size).alias("page_size"),
            "http_status",
            "body",
        ),
        **_page_parquet_options(page_size),
    )
    invalid_df = summarise_pages(pages_df).where(
        f"objects IS DISTINCT FROM if(page_no < {num_full_pages}, page_size, {remainder})"
    )
    if page := invalid_df.orderBy("page_no").first():
        reason = (
            "could not be read"
            if page.objects is None
            else f"holds {page.objects} rows, which does not fit"
        )
        raise PageError(f"page {page.page_no} of pages 0 to {num_full_pages} {reason}")
    return pages_df


def fetched_rows(pages: DataFrame) -> DataFrame:
    """Explode the output of `fetch_pages` into string-typed order rows, with `page_no` and `row_no`."""
    return explode_pages(
        pages.withColumn("rows_before", F.expr("bigint(page_no) * page_size")),
        "page_no",
    )


def page_ranges(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each page's requested range, with its row count and min and max order ID from `fetched_rows`."""
    page_stats_df = rows.groupBy("page_no").agg(
        F.count("*").alias("n_rows"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
    )
    return pages.join(page_stats_df, "page_no", "left").selectExpr(
        "bigint(page_no) * page_size AS range_start",
        "bigint(page_no + 1) * page_size - 1 AS range_end",
        "coalesce(n_rows, 0) AS n_rows",
        "first_order_id",
        "last_order_id",
    )


def _page_parquet_options(page_size: int) -> dict[str, str]:
    """Return Parquet options that keep only a few response bodies in memory per read or write task.

    Row groups are kept small because a reader decodes thousands of values at once, but never more than one row group.
    Statistics are disabled for `body` because the writer would retain each row group's min and max until it closes
    the file.
    """
    return {
        "parquet.block.row.count.limit": str(
            max(_ORDERS_PER_ROW_GROUP // page_size, 1)
        ),
        "parquet.column.statistics.enabled#body": "false",
        "compression": "zstd",
    }


def _has_row(transport: Transport, row: int) -> bool:
    status, body = transport(row, row)
    try:
        rows = json.loads(body) if 200 <= status <= 299 else None
    except ValueError:
        rows = None
    if not isinstance(rows, list) or len(rows) > 1:
        raise PageError(
            f"the request for row {row} gave status {status} and no array of at most one row"
        )
    if rows and row >= _MAX_ROW_COUNT:
        raise PageError("the endpoint ignores the range that it is asked for")
    return bool(rows)
