"""Row-level transformations as native Spark column expressions, without Python UDFs.

Like Spark's built-in functions, they accept a Column or a column name.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def compute_once(value: ColumnOrName) -> Column:
    """Prevent downstream filters and projections from re-evaluating an expensive expression.

    The optimizer inlines ordinary expressions at every reference, but never the
    output of a generator such as ``explode``.
    """
    return F.explode(F.array(value))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    value = to_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)
