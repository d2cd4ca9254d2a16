"""Column expressions for stack traces, email addresses and message text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

# HTML special characters. The ampersand must come first to avoid double-escaping the entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

# Matches `database`.`table`. Uses a lookahead so that it still matches after a catalog prefix.
_TABLE_NAME_PATTERN = r"`(?=([^`]++`\.`[^`]++)`)"


def escape_html(text: Column | str) -> Column:
    """Escape text for use as HTML element content. The escaping is fully reversible."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def format_compact_number(number: Column) -> Column:
    """Format a number without a trailing ``.0``, e.g. ``5`` instead of ``5.0``."""
    return regexp_replace(number.cast("string"), r"\.0$", "")


def error_message(trace: Column | str) -> Column:
    """Return the last non-blank line of a stack trace, trimmed, or an empty string if none."""
    last_line = substring_index(rtrim(trace, lit(" \t\r\n")), "\n", -1)
    return ltrim(last_line, lit(" \t\r"))


def mask_particulars(text: Column | str) -> Column:
    """Replace backtick-quoted identifiers with ``?`` and numbers with ``#``."""
    return regexp_replace(regexp_replace(text, "`[^`]*+`", "?"), "[0-9]+", "#")


def named_tables(trace: Column | str) -> Column:
    """Extract the distinct tables in a stack trace as (database_name, table_name) structs."""
    table_refs = array_distinct(regexp_extract_all(trace, lit(_TABLE_NAME_PATTERN), 1))
    return transform(
        table_refs,
        lambda table_ref: struct(
            substring_index(table_ref, "`", 1).alias("database_name"),
            substring_index(table_ref, "`", -1).alias("table_name"),
        ),
    )


def normalize_emails(addresses: Column | str) -> Column:
    """Trim, lowercase and deduplicate email addresses, dropping blank entries."""
    normalized = transform(addresses, lambda address: lower(trim(address)))
    return array_distinct(F.filter(normalized, lambda address: address != ""))


def default_if_empty(addresses: Column, fallback: tuple[str, ...]) -> Column:
    """Return ``addresses``, or ``fallback`` if the array is null or empty."""
    return when(size(addresses) > 0, addresses).otherwise(lit(list(fallback)))
