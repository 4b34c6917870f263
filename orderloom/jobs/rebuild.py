"""End-to-end pipeline, from source responses to published totals."""

from pyspark.sql import DataFrame

from orderloom.jobs.clean import build_clean_table
from orderloom.jobs.ingest import ingest
from orderloom.jobs.rates import load_rates
from orderloom.jobs.run_log import failures_logged, log_success
from orderloom.jobs.totals import build_totals
from orderloom.schemas import ORDER_COLUMNS, TABLES
from orderloom.sources.tables import empty_table
from orderloom.sources.warehouse import Release, Warehouse

STAGES = ("ingest", "clean", "rates", "totals")

_FINISHED_STAGES_KEY = "finished_stages"


def rebuild(
    warehouse: Warehouse,
    pages_df: DataFrame,
    payloads_df: DataFrame,
    only_stage: str | None = None,
) -> list[str]:
    """Run all `STAGES`, or just `only_stage`, log the outcome, and return the stages that ran.

    Each stage reads the output of earlier stages and commits one release, which also checkpoints its completion. An
    interrupted run resumes after its last finished stage; after a complete run, the next starts from the beginning.
    """
    if only_stage is not None and only_stage not in STAGES:
        raise ValueError(f"{only_stage!r} is not one of the stages {', '.join(STAGES)}")
    finished_stages = warehouse.latest().notes.get(_FINISHED_STAGES_KEY, [])
    stages = (
        [only_stage]
        if only_stage
        else [stage for stage in STAGES if stage not in finished_stages]
    )
    with failures_logged(warehouse):
        for stage in stages:
            with warehouse.release() as release:
                row_counts = _run_stage(stage, release, pages_df, payloads_df)
                if not only_stage:
                    release.notes[_FINISHED_STAGES_KEY] = (
                        [] if stage == STAGES[-1] else STAGES[: STAGES.index(stage) + 1]
                    )
                if stage == stages[-1]:
                    log_success(release, row_counts)
    return stages


def _run_stage(
    stage: str, release: Release, pages_df: DataFrame, payloads_df: DataFrame
) -> dict[str, int]:
    """Run one stage and return any row counts to monitor across runs."""
    match stage:
        case "ingest":
            ingest(release, pages_df)
        case "clean":
            build_clean_table(
                release, release.read("orders_raw").select(*ORDER_COLUMNS)
            )
        case "rates":
            # Fall back to an empty rate table so that EUR lines can still be totaled.
            if not load_rates(release, payloads_df) and not release.has("fx_rates"):
                release.replace(
                    "fx_rates", empty_table(release.spark, TABLES["fx_rates"])
                )
        case "totals":
            return build_totals(release)
    return {}
