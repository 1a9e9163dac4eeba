"""Column expressions that use only built-in Spark functions and support both batch and streaming DataFrames."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode_outer, greatest, least, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that negating the result matches all remaining rows."""
    return condition.eqNullSafe(True)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Null maps to the lower bound."""
    return least(greatest(value, lit(low)), lit(high))


def evaluate_once(expr: Column) -> Column:
    """Force an expression to be evaluated once per row. Use it as the top-level expression in `withColumn`.

    The optimizer inlines a regular expression into every filter that references it, which repeats expensive
    parsing. Generator output is not inlined.
    """
    return explode_outer(array(expr))
