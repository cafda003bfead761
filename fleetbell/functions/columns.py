"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column if needed, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda in ``func`` uses it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, truncating toward zero. ``/`` casts to double, which loses nanosecond precision."""
    return F.call_function("div", to_column(dividend), F.lit(divisor))


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from ``text``, returning null if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))
