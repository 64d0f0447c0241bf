"""Load the `nps` table, enforcing a unique, non-null `id`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.keys import (
    find_key_violations,
    find_conflict_candidates,
    validate_inserts,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.tables.checks import CheckFailed, require
from tallyhouse.tables.published import PublishedTable
from tallyhouse.tables.warehouse import Warehouse

KEY = ("id",)


def load_keyed(
    rows: DataFrame,
    keys: Sequence[str],
    target: PublishedTable,
    rejects: PublishedTable,
    strict: bool = False,
) -> None:
    """Append `rows` that satisfy the primary key on `keys` to `target`, and the rest to `rejects`.

    Identical rows are deduplicated and rows already in either table are skipped, so the load is
    idempotent and no row ends up in both. A conflicting key remains a conflict in later loads. In
    strict mode, nothing is written if any row would be rejected.
    """
    if strict:
        _require_no_violations(find_key_violations(rows, keys))
    existing_rows = rows.limit(0).withColumn("reason", F.lit(None).cast("string"))
    if existing_tables := [
        table.read() for table in (target, rejects) if table.exists()
    ]:
        for table in existing_tables:
            existing_rows = existing_rows.unionByName(table, allowMissingColumns=True)
        existing_rows = materialize(find_conflict_candidates(rows, existing_rows, keys))
    validated = materialize(validate_inserts(rows, existing_rows, keys))
    rejected = validated.filter(F.isnotnull("reason"))
    if strict:
        require(
            rejected.isEmpty(), f"{target}: a key is already claimed by another row"
        )
    rejects.append(rejected)
    target.append(validated.filter(F.isnull("reason")).drop("reason"))


def nps_keyed_load(
    spark: SparkSession, source: Source, schema: str | None = None, strict: bool = False
) -> DataFrame:
    """Load answers with a unique, non-null id into `nps` and the rest into `nps_rejected`.

    If different answers share an id, all are rejected. Existing answers are never overwritten.
    """
    warehouse = Warehouse(spark, schema)
    target = warehouse.published("nps")
    rejects = warehouse.published("nps_rejected")
    load_keyed(RawTables(spark, source).answers, KEY, target, rejects, strict)
    return target.read()


def nps_key_check(
    spark: SparkSession, source: Source, keys: Sequence[str] = KEY, strict: bool = False
) -> DataFrame:
    """Return null or duplicate keys in the source answers. If `strict`, fail on any violation."""
    violations = find_key_violations(RawTables(spark, source).answers, keys)
    if strict:
        _require_no_violations(violations)
    return violations


def _require_no_violations(violations: DataFrame) -> None:
    example = violations.first()
    if example is not None:
        raise CheckFailed(
            f"a key is missing or repeated, for example {example.asDict()}"
        )
