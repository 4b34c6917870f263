"""Client for fetching exchange rates from the rate provider."""

import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.endpoint import http_get

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a currency and an inclusive date range, and returns the HTTP status and a rate payload. The payload also
# includes the latest rate on or before the start date. Raises OSError if no response is received.
Provider = Callable[[str, date, date], tuple[int, str]]

_RESPONSE_SCHEMA = pa.schema({"http_status": pa.int32(), "body": pa.string()})


@dataclass(frozen=True)
class HttpProvider:
    """HTTP rate provider. `url` is a template with the placeholders `{currency}`, `{start}` and `{end}`."""

    url: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __call__(self, currency: str, start: date, end: date) -> tuple[int, str]:
        return http_get(
            self.url.format(currency=quote(currency, safe=""), start=start, end=end),
            self.headers,
        )


def fetch_provider_responses(
    requests: DataFrame, provider: Provider, max_concurrency: int = 4
) -> DataFrame:
    """Send each request (`currency`, `start_date`, `end_date`) and add its response as `rate_payloads` columns.

    At most `max_concurrency` requests run at once. Materialize the result, or every action will resend the requests.
    """

    def fetch_response(currency: str, start_date: date, end_date: date) -> dict:
        try:
            return dict(
                zip(_RESPONSE_SCHEMA.names, provider(currency, start_date, end_date))
            )
        except OSError:
            return {}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [request | fetch_response(**request)],
                    pa.schema([*batch.schema, *_RESPONSE_SCHEMA]),
                )

    partitioned_df = requests.select("currency", "start_date", "end_date").repartition(
        max_concurrency, "currency"
    )
    responses_df = partitioned_df.mapInArrow(
        fetch_partition,
        "currency string, start_date date, end_date date, http_status int, body string",
    )
    return responses_df.withColumns(
        {"payload_id": F.xxhash64("currency"), "fetched_at": F.current_timestamp()}
    )
