"""Column expressions for validating, normalizing and hashing keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_non_empty(*columns: str) -> Column:
    """Check that all string columns are non-null and non-empty. Never returns null, so it is safe to negate."""
    return F.expr(
        " AND ".join(f"{column} IS NOT NULL AND {column} <> ''" for column in columns)
    )


def normalize_email(column: str) -> Column:
    """Trim spaces from an email address and lowercase its ASCII letters. Return null if the result is empty."""
    normalized_sql = f"translate(trim({column}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return F.expr(f"CASE WHEN trim({column}) <> '' THEN {normalized_sql} END")


def content_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a null-safe 64-bit hash. Plain `xxhash64` skips nulls, so (null, 'a') and ('a', null) would collide."""
    return F.expr(
        f"xxhash64({seed}, "
        + ", ".join(f"`{column}`, `{column}` IS NULL" for column in columns)
        + ")"
    )
