"""Prevent expensive expressions from being evaluated twice."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(expression: Column) -> Column:
    """Wrap `expression` to block predicate pushdown when the resulting column is filtered on.

    Spark would otherwise inline the expression into the filter. It cannot push that filter through
    an `explode`.
    """
    return F.explode(F.array(expression))
