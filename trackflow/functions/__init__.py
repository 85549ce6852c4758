"""Column expressions composed of Spark built-in functions, for both batch and streaming DataFrames."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters and joins reuse its result instead of recomputing it.

    Predicate pushdown inlines the expressions a filter depends on, but never crosses a generator.
    """
    return explode(array(expr))
