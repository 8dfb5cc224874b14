"""Column expressions. All use built-in Spark functions and run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(struct: Column) -> Column:
    """Expand the fields of an expensive struct, evaluating it exactly once per row.

    Predicate pushdown copies projected expressions into the filter. Wrapping the struct in a
    generator prevents that.
    """
    return F.inline(F.array(struct))
