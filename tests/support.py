"""Test data builders and assertion helpers. All names, addresses and amounts in the tests are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.schemas import TABLES

INPUT_TABLES = [table for table in TABLES if table != "orders_clean"]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,6)": pa.decimal128(12, 6),
}

DEFAULT_ORDER = {
    "order_id": "o1",
    "customer_id": "1",
    "customer_email": "a@shop.example",
    "order_ts": "2026-08-20T10:58:06",
    "status": "completed",
    "channel": "webshop",
    "sku": "S1",
    "product_name": "Novel",
    "category": "Books",
    "qty": "1",
    "unit_price": "10.00",
    "currency": "EUR",
    "country": "RO",
    "fx_reference_date": "2026-08-24",
}


def make_timestamp(**offset) -> datetime:
    """Return a timestamp offset from noon UTC on the default order's date."""
    return datetime(2026, 8, 20, 12, tzinfo=UTC) + timedelta(**offset)


def make_order(**overrides) -> dict:
    return {**DEFAULT_ORDER, **overrides}


def make_feed_row(
    feed_id: int, received_at: datetime | None = None, batch_id: int = 1, **overrides
) -> dict:
    return make_order(
        feed_id=feed_id,
        batch_id=batch_id,
        received_at=received_at or make_timestamp(seconds=feed_id),
        **overrides,
    )


def make_fx_rate(rate_date: str, rate: str, currency: str = "RON") -> dict:
    return {
        "rate_date": date.fromisoformat(rate_date),
        "currency": currency,
        "rate_to_eur": Decimal(rate),
    }


def make_page(
    page_no: int,
    body,
    source_id: int = 1,
    fetched_at: datetime = make_timestamp(),
    page_size: int = 2,
    status=200,
) -> dict:
    return {
        "source_id": source_id,
        "fetched_at": fetched_at,
        "page_no": page_no,
        "page_size": page_size,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def payload(
    payload_id: int, body, fetched_at: datetime | None = None, status=200
) -> dict:
    return {
        "payload_id": payload_id,
        "fetched_at": fetched_at or make_timestamp(hours=payload_id),
        "http_status": status,
        "body": (
            json.dumps({"base": "EUR", "rates": body})
            if isinstance(body, dict)
            else body
        ),
    }


def corrupt_text(rng: Random, text: str, alphabet: str) -> str:
    """Randomly insert, replace or delete one or two characters."""
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", *rng.sample(alphabet, 3)])
        text = text[:position] + replacement + text[position + rng.choice([0, 1, 1]) :]
    return text


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    columns = (column.split(" ") for column in TABLES[table].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in columns})
    )


def make_df(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(table, rows))


def append_input_file(input_dir, table: str, rows: list[dict]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = Path(input_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_input_tables(input_dir, **tables: list[dict]) -> str:
    """Write every input table and return the directory path. Unspecified tables are empty."""
    for table in INPUT_TABLES:
        append_input_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


def run_sql(input_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(input_dir) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def evaluate_expression(spark, expression, texts: list[str | None]) -> list:
    """Evaluate an expression for each input string, exposed as the column `text`."""
    return (
        spark.createDataFrame(pa.table({"text": texts}))
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def collect_row_multiset(df, *columns: str) -> Counter:
    """Collect a DataFrame, or the selected columns, as a multiset of row tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(_table_to_tuples(table))


def make_multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows = Counter(_table_to_tuples(actual.select(exact_cols)))
    expected_rows = Counter(_table_to_tuples(expected.select(exact_cols)))
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus {unexpected[:3]}, {len(missing)} missing {missing[:3]}"
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    for name in float_cols:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert actual_values.is_null().equals(expected_values.is_null()), name
        assert actual_values.drop_null().to_numpy() == pytest.approx(
            expected_values.drop_null().to_numpy(), rel=1e-9, abs=1e-15
        ), name


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def _capture_spark_events(spark):
    """Yield a list that is populated with the block's Spark events on exit."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    events = []
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(f"file:{log_dir}"),
            conf,
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield events
        finally:
            spark_context.listenerBus().waitUntilEmpty(60_000)
            spark_context.removeSparkListener(listener)
            listener.stop()
        events += map(json.loads, (Path(log_dir) / "events").read_text().splitlines())


@contextmanager
def rows_moved(spark):
    """Count the rows `read`, `shuffled` and `written` by the block's tasks, using the Spark event log."""
    row_counts = Counter()
    with _capture_spark_events(spark) as events:
        yield row_counts
    for event in events:
        if task_metrics := event.get("Task Metrics"):
            row_counts["read"] += task_metrics["Input Metrics"]["Records Read"]
            row_counts["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_counts["written"] += task_metrics["Output Metrics"]["Records Written"]


@contextmanager
def largest_task(spark):
    """Record the block's per-task maxima: output rows of one hash aggregate (`groups`) and shuffle rows read (`received`)."""
    peak_metrics = Counter()
    with _capture_spark_events(spark) as events:
        yield peak_metrics
    plan_nodes, accumulator_ids = [
        event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event
    ], set()
    while plan_nodes:
        node = plan_nodes.pop()
        plan_nodes += node["children"]
        if node["nodeName"] == "HashAggregate":
            accumulator_ids |= {
                metric["accumulatorId"]
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            }
    for event in events:
        if task_metrics := event.get("Task Metrics"):
            group_counts = [
                int(metric["Update"])
                for metric in event["Task Info"]["Accumulables"]
                if metric["ID"] in accumulator_ids
            ]
            peak_metrics |= Counter(
                groups=max(group_counts, default=0),
                received=task_metrics["Shuffle Read Metrics"]["Total Records Read"],
            )


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a job."""


@contextmanager
def stopping(module, function: str, at_call: int = 1):
    """Inject a SimulatedFailure on call number `at_call` to the module's function and assert that the block raises it."""
    original = getattr(module, function)
    call_counter = count(1)

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) == at_call:
            raise SimulatedFailure("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(module, function, fail_or_delegate)
        yield


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
