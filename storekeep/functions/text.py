"""Column expressions for whitespace, null and empty strings, and message templates."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    trim,
)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace, including the ideographic spaces found in manually entered cells."""
    return btrim(text, lit(WHITESPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return whether the text is neither null nor empty. Never null."""
    return null_to_empty(text) != ""


def render_template(template: str, **values: Column | str) -> Column:
    """Fill a template's ``{name}`` placeholders from columns. Null values render as empty strings."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field is None:
            continue
        if field not in values:
            raise ValueError(
                f"template field {{{field}}} is not one of {sorted(values)}"
            )
        value = values[field]
        parts.append((col(value) if isinstance(value, str) else value).cast("string"))
    return concat_ws("", *parts)
