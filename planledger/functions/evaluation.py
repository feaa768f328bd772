"""Helpers to avoid evaluating an expensive expression twice."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap `column` so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown moves a filter below the projections it depends on and inlines their expressions.
    Spark does not push a filter on a generator's output below the generator.
    """
    return F.explode(F.array(column))
