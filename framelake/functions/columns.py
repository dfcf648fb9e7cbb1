"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_of(value: Column | str) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def optimization_barrier(value: Column) -> Column:
    """Wrap a ``withColumn`` expression so that it is evaluated once, in its own plan node.

    Catalyst inlines ordinary expressions into every downstream filter or call that uses them,
    but does not inline generators.
    """
    return F.explode(F.array(value))
