"""Shared readers for the plans' input tables and their cleaned and converted forms."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.clean import build_clean_table, read_current_lines
from orderloom.operators.cleaning import clean_lines
from orderloom.operators.conversion import convert_to_eur
from orderloom.schemas import CLEAN_COLUMNS
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import has_table, read_table
from orderloom.sources.warehouse import Release, Snapshot, Warehouse


def read_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the clean table, including any applied feed updates, or fall back to cleaning the raw orders."""
    snapshot = Snapshot(spark, input_dir)
    if snapshot.has("orders_clean"):
        return read_current_lines(snapshot).select(*CLEAN_COLUMNS)
    if has_table(spark, input_dir, "orders_clean"):
        return read_table(spark, input_dir, "orders_clean")
    return clean_lines(read_table(spark, input_dir, "orders_raw", spread=True))


def read_clean_materialized(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    """Select `columns` from `read_clean`, materializing them if needed so repeated reads do not rerun cleaning."""
    clean = read_clean(spark, input_dir).select(*columns)
    return clean if has_table(spark, input_dir, "orders_clean") else materialize(clean)


def read_converted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the clean lines and convert them to EUR using the rates stored in `input_dir`."""
    return convert_to_eur(
        read_clean(spark, input_dir), read_table(spark, input_dir, "fx_rates")
    )


def open_seeded_warehouse(
    spark: SparkSession, input_dir: str, output_dir: str | None, *tables: str
) -> Warehouse:
    """Open the warehouse at `output_dir`, seeding any missing `tables` from the inputs where possible."""
    warehouse = Warehouse(spark, output_dir)

    def seed_table(release: Release, table: str) -> None:
        if has_table(spark, input_dir, table):
            df = (
                read_clean(spark, input_dir)
                if table == "orders_clean"
                else read_table(spark, input_dir, table)
            )
            release.replace(table, df)
        elif table == "orders_clean":
            build_clean_table(
                release, read_table(spark, input_dir, "orders_raw", spread=True)
            )

    snapshot = warehouse.latest()
    if missing_tables := [table for table in tables if not snapshot.has(table)]:
        with warehouse.release() as release:
            run_concurrently(
                spark,
                *(partial(seed_table, release, table) for table in missing_tables),
            )
    return warehouse
