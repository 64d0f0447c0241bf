"""Top-N selection and deduplication. Each task applies the limit locally before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_place"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `rank_column`.

    Spark applies the limit before and after the shuffle, so a hot group shuffles `n` rows per task.
    This holds for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= n)


def top(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the top `n` rows overall, sorted, with their 1-based rank in `rank_column`."""
    top_df = df.orderBy(*order_by).limit(n)
    rank = F.row_number().over(Window.orderBy(*order_by))
    return top_df.select(rank.alias(rank_column), "*").orderBy(rank_column)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row. Null is treated as a regular key value."""
    return top_per_group(df, keys, order_by, 1, _RANK).drop(_RANK)


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    tiebreakers: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `version` (null ranks highest).

    Ties are broken by the greater value in each `tiebreakers` column in turn, with null lowest and
    NaN highest. The default is all other columns, so the result is independent of input order.
    """
    if tiebreakers is None:
        tiebreakers = [name for name in df.columns if name not in (*keys, version)]
    return keep_first(df, keys, latest_first(version, tiebreakers))


def latest_first(version: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return the sort order used by `keep_latest`."""
    return [F.desc_nulls_first(version), *map(F.desc_nulls_last, tiebreakers)]
