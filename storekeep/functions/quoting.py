"""Quoting and escaping of identifiers and literals for generated SQL and Markdown."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, regexp_replace, replace

# Escape sequences for Hive and Spark string literals. The backslash must come first to avoid double escaping.
_WAREHOUSE_ESCAPES = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "${": "$\\{"}


def replace_each(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _escape_and_quote(
    text: Column | str, quote: str, escapes: Mapping[str, str]
) -> Column:
    return concat(lit(quote), replace_each(text, escapes), lit(quote))


def backtick_quote(name: Column | str) -> Column:
    """Quote a name as a MySQL, Hive or Spark identifier."""
    return _escape_and_quote(name, "`", {"`": "``"})


def double_quoted(name: Column | str) -> Column:
    """Quote a name as a standard SQL identifier."""
    return _escape_and_quote(name, '"', {'"': '""'})


def mysql_literal(text: Column | str) -> Column:
    """Quote text as a MySQL string literal."""
    return _escape_and_quote(text, "'", {"\\": "\\\\", "'": "''"})


def warehouse_literal(text: Column | str) -> Column:
    """Quote text as a single-line Hive or Spark string literal, escaped to prevent variable substitution."""
    return _escape_and_quote(text, "'", _WAREHOUSE_ESCAPES)


def markdown_text(text: Column | str) -> Column:
    """Escape text for use in a Markdown heading or table cell."""
    return regexp_replace(
        replace_each(text, {"\\": "\\\\", "|": "\\|", "<": "\\<"}),
        r"\r\n|\r|\n",
        "<br>",
    )


def quote_identifier(name: str) -> str:
    """Quote a Python string as a Spark identifier. Safe for names containing dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote a Python string as a Spark string literal, for clauses that do not support bind parameters."""
    for old, new in _WAREHOUSE_ESCAPES.items():
        text = text.replace(old, new)
    return f"'{text}'"


def column(name: str) -> Column:
    """Reference a column by its exact name, treating dots and backticks literally."""
    return col(quote_identifier(name))
