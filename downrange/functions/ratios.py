"""Integer ratios, rounded half up without floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from downrange.functions import ColumnOrName, to_column


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Return the rounded ratio of non-negative integers as a double; null on division by zero."""
    scale = 10**places
    dividend, divisor = (
        to_column(col).cast("decimal(30, 0)") for col in (numerator, denominator)
    )
    scaled = F.call_function(
        "div", dividend * (2 * scale) + divisor, F.nullifzero(divisor * 2)
    )
    return scaled / float(scale)


def percent(count: ColumnOrName, total: ColumnOrName, places: int = 2) -> Column:
    """Return ``count`` as a percentage of ``total`` (1 of 32 is 3.13); null if ``total`` is 0."""
    return rounded_ratio(100 * to_column(count), total, places)
