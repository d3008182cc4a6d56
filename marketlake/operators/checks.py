"""Table constraints that Parquet does not enforce: not-null, maximum length,
uniqueness and foreign keys. Row-level rules give a reason per row so the
load can quarantine the row; table-level rules raise and fail the write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """A unique or foreign-key rule does not hold for a batch."""


def check_columns(not_null: list[str] = (), max_length: dict[str, int] | None = None) -> Column:
    """The first rule a row breaks, as text, or null when it breaks none."""
    reason = F.lit(None).cast("string")
    for name, limit in reversed(list((max_length or {}).items())):
        reason = F.when(F.length(F.col(name)) > limit, F.lit(f"too_long:{name}")).otherwise(reason)
    for name in reversed(list(not_null)):
        reason = F.when(F.col(name).isNull(), F.lit(f"null:{name}")).otherwise(reason)
    return reason


def row_violations(df: DataFrame, reason: Column, table: str) -> DataFrame:
    """(rule, example) rows for rows that ``reason`` gives a text for."""
    broken = df.select(reason.alias("_reason"), F.to_json(F.struct(*df.columns)).alias("example"))
    return broken.where(F.col("_reason").isNotNull()).select(F.concat(F.lit(f"{table}: "), "_reason").alias("rule"), "example")


def unique_violations(df: DataFrame, keys: list[str], table: str) -> DataFrame:
    """(rule, example) rows for key values that occur more than once."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    return dup.select(F.lit(f"{table}: unique {keys}").alias("rule"), F.to_json(F.struct(*keys)).alias("example"))


def foreign_key_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str, table: str) -> DataFrame:
    """(rule, example) rows for non-null references without a parent."""
    orphans = (
        child.where(F.col(fk).isNotNull())
        .select(F.col(fk).alias("_fk"))
        .join(parent.select(F.col(pk).alias("_fk")), "_fk", "left_anti")
    )
    return orphans.select(F.lit(f"{table}: {fk} references {pk}").alias("rule"),
                          F.col("_fk").cast("string").alias("example"))


def enforce(violations: list[DataFrame]) -> None:
    """Run every rule in one job; raise on the first violation found."""
    if not violations:
        return
    union = violations[0]
    for v in violations[1:]:
        union = union.unionByName(v)
    found = union.limit(1).collect()
    if found:
        raise ConstraintViolation(f"{found[0]['rule']} broken, e.g. {found[0]['example']}")


def check_unique(df: DataFrame, keys: list[str], table: str) -> None:
    """Raise when a key value occurs more than once."""
    enforce([unique_violations(df, keys, table)])


def check_foreign_key(child: DataFrame, fk: str, parent: DataFrame, pk: str, table: str) -> None:
    """Raise when a non-null reference has no parent row."""
    enforce([foreign_key_violations(child, fk, parent, pk, table)])
