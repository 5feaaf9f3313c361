"""Column expressions shared by the operators. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword name, for use in ``select`` and ``agg``."""
    return [
        F.expr(f"{value} AS {name}") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]
