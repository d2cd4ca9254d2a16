"""Shorthand for building lists of aliased column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each expression by its keyword for ``select`` or ``agg``. Strings are parsed as SQL."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]
