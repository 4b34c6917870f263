"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import PipelineError
from orderloom.sources.files import HadoopFiles

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SCAN_STEP = re.compile(r"[ :+-]*(Project|Filter|Union|Relation|LocalRelation|Range)\b")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory accessible to all executors.

    It is deleted when the enclosing `scratch_scope` exits or, outside a scope, when the application exits.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise PipelineError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    scratch_dir, cleanup = HadoopFiles(spark, root).make_temporary_folder(
        root, "orderloom"
    )
    if scope := _scope.get():
        scope.callback(cleanup)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Delete scratch directories created within the block on exit, so they do not accumulate in a stream or loop.

    To defer cleanup, take ownership of the callbacks by calling `pop_all` on the yielded stack.
    """
    with ExitStack() as cleanup_stack:
        token = _scope.set(cleanup_stack)
        try:
            yield cleanup_stack
        finally:
            _scope.reset(token)


def materialize(frame: DataFrame, **options: str) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    `options` are passed to the Parquet writer. Parquet is used instead of `checkpoint()` because it is several times
    smaller, supports column pruning, and gives the planner accurate size statistics.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def ensure_materialized(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless it is cheap to recompute (only scans, projections, filters and unions)."""
    plan_lines = frame._jdf.queryExecution().optimizedPlan().treeString().splitlines()
    return frame if all(map(_SCAN_STEP.match, plan_lines)) else materialize(frame)
