"""Regex-based normalization and table reference extraction for sampled SQL statements, without a full parser."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

ACCESS_TYPES = ("read", "write", "maintenance")

_IDENTIFIER = r'(?:"(?:[^"]|"")++"|[\p{L}_][\p{L}\p{N}_$]*+)'
_TABLE = rf"{_IDENTIFIER}(?:\s*\.\s*{_IDENTIFIER})*+"

# Numbers, comments, literals, and FROM or UPDATE keywords not followed by a table. Group 1 preserves quoted names.
_NOISE_PATTERNS = (
    r'((?:"[^"]*")++)',
    r"(?<![\w\p{L}$])[0-9]+",
    r"--[^\n]*",
    r"/\*.*?(?:\*/|\z)",
    r"(?<!\w)e'(?:[^'\\]++|\\.|'')*+(?:'|\z)",
    r"'[^']*(?:'|\z)",
    r"\$(\w*)\$.*?(?:\$\2\$|\z)",
    r"(?<!\w)(?:distinct\s+from|(?:extract|substring|trim|overlay)\s*\([^()]*?\bfrom|(?:for|do|key|then)\s+update)\b",
)
_NOISE = "(?is)" + "|".join(_NOISE_PATTERNS)

# Modifiers that can precede TABLE or VIEW in DDL.
_TABLE_MODIFIERS = r"or\s+replace|global|local|temp(?:orary)?|unlogged|materialized|foreign|readable|writable|external|web"
# At the start of a query, TABLE is shorthand for SELECT * FROM.
_TABLE_COMMAND = r"(?i)(\A|[;(]|\b(?:as|union|intersect|except|all|distinct|explain)\b)\s*+table(?=\s)"

# Keywords that precede a table name, for each access type other than read.
_ACCESS_KEYWORDS = {
    "write": r"into(?:\s+(?:temp(?:orary)?|unlogged|table)\b)*|update|truncate(?:\s+table\b)?|copy",
    "maintenance": (
        rf"(?:alter|drop|create|refresh|reindex|comment\s+on)(?:\s+(?:{_TABLE_MODIFIERS}))*\s+(?:table|view)"
        r"(?:\s+concurrently\b)?|lock(?:\s+table\b)?|cluster"
        rf"|index(?:\s+(?!on\b){_IDENTIFIER})*+\s+on"
        r"|vacuum(?:\s*\(\)|\s+(?:full|freeze|verbose|analy[sz]e)\b)*|(?<!explain\s)analy[sz]e(?:\s+verbose\b)?"
    ),
}
_ACCESS_PREFIX = (
    rf"\b(?>{'|'.join(_ACCESS_KEYWORDS.values())})\s+(?:if\s+(?:not\s+)?exists\s+)?+"
)
# Keywords that terminate a FROM or USING list.
_CLAUSE = "where|group|having|window|order|limit|offset|fetch|for|union|intersect|except|returning|when|conflict|set"
_FROM_LIST = rf"""\b(?:from|using)\b(?:"[^"]*+"|\bcase\b.*?\bend\b|(?!\b(?:{_CLAUSE})\b)[^;"])*+"""
_TABLE_REFERENCE = (
    rf"(?is){_FROM_LIST}|{_ACCESS_PREFIX}(?:only\s+)?+{_TABLE}(?:\s*,\s*{_TABLE})*+"
)
_TARGET_TABLE = rf"(?i)(?:\A{_ACCESS_PREFIX}|,\s*)(?:only\s+)?+({_TABLE})"
# A name followed by parentheses is a function call, not a table.
_SOURCE_TABLE = rf"(?i)(?:\A\w++|,|\bjoin\b)\s*+(?:(?:only|lateral)\b\s*)?+(?!stdin\b)({_TABLE})(?!\s*\()"
# A CTE comes into scope after its closing parenthesis, or immediately if it is recursive.
_AS_QUERY = r"\s*(?:\(\)\s*)?as\s*(?:(?:not\s+)?materialized\s*)?\(\)"
_CTE_NAME = rf"(?i)(?:\bwith\s+recursive\s++|(?:\bwith\b|,)\s*+(?={_IDENTIFIER}{_AS_QUERY}))({_IDENTIFIER})"


def normalize_statement(statement: Column) -> Column:
    """Lowercase a statement, replace string literals and numbers with ``?``, and collapse whitespace."""
    masked = regexp_replace(lower(statement), "'[^']*'|[0-9]+", "?")
    return trim(regexp_replace(masked, r"\s+", " "))


def sanitize_statement(statement: Column) -> Column:
    """Strip literals, comments and anything else that could be mistaken for a table reference."""
    return regexp_replace(statement, _NOISE, "$1 ")


def extract_table_references(sanitized_sql: Column, default_schema: str) -> Column:
    """Extract distinct (``access``, ``written_schema``, ``written_table``) table references from sanitized SQL."""

    def extract_clause_tables(clause: Column, cte_names: Column) -> Column:
        cases = (
            when(clause.rlike(rf"(?i)\A(?:{pattern})\s"), kind)
            for kind, pattern in _ACCESS_KEYWORDS.items()
        )
        is_read = clause.rlike(r"(?i)\A(?:from|using)\b")
        access_type = coalesce(*cases, lit("read"))
        names = regexp_extract_all(clause, lit(_SOURCE_TABLE)), regexp_extract_all(
            clause, lit(_TARGET_TABLE)
        )
        tables = transform(
            when(is_read, names[0]).otherwise(names[1]),
            lambda name: _extract_identifiers(name, f"({_IDENTIFIER})"),
        )
        return transform(
            F.filter(
                tables,
                lambda parts: ~(
                    is_read & (size(parts) == 1) & array_contains(cte_names, parts[0])
                ),
            ),
            lambda parts: struct(
                access_type.alias("access"),
                coalesce(try_element_at(parts, lit(-2)), lit(default_schema)).alias(
                    "written_schema"
                ),
                try_element_at(parts, lit(-1)).alias("written_table"),
            ),
        )

    def extract_scope_tables(scope: Column) -> Column:
        clauses = regexp_extract_all(scope["text"], lit(_TABLE_REFERENCE), 0)
        return flatten(
            transform(
                clauses,
                lambda clause: extract_clause_tables(clause, scope["named_queries"]),
            )
        )

    queries = regexp_replace(sanitized_sql, _TABLE_COMMAND, "$1 from")
    exports_as_reads = regexp_replace(
        queries, rf"(?i)\bcopy(\s+{_TABLE})\s*(?:\([^()]*\)\s*)?to\b", "from$1 where"
    )
    deletes_as_updates = regexp_replace(
        exports_as_reads, r"(?i)\bdelete\s+from\b", "update"
    )
    return array_distinct(
        flatten(transform(_split_scopes(deletes_as_updates), extract_scope_tables))
    )


def _split_scopes(sanitized_sql: Column) -> Column:
    """Split a statement into scopes: one per pair of parentheses, plus the top level.

    Each scope has its ``text``, with nested parentheses emptied, and the visible CTE names in ``named_queries``.
    A stack tracks the text of the open scopes. A standalone parenthesized join is prefixed with FROM.
    """

    def make_state(stack: Column, scopes: Column) -> Column:
        return struct(stack.alias("stack"), scopes.alias("levels"))

    def peek_scope(stack: Column) -> Column:
        text = regexp_replace(
            stack[0], r"(?is)\A(?!.*\b(?:from|using(?!\s*\())\b)(?=.*\bjoin\b)", "from "
        )
        cte_names = _extract_identifiers(array_join(stack, " ; "), _CTE_NAME)
        return struct(text.alias("text"), cte_names.alias("named_queries"))

    def pop(stack: Column, count: Column | int = 1) -> Column:
        return F.slice(stack, count + 1, size(stack))

    def append_to_top(stack: Column, text: Column) -> Column:
        return array_prepend(pop(stack), concat(stack[0], text))

    def consume(acc: Column, token: Column) -> Column:
        stack, scopes = acc["stack"], acc["levels"]
        closed_state = make_state(
            append_to_top(pop(stack), lit("() ")),
            array_append(scopes, peek_scope(stack)),
        )
        return (
            when(token == "(", make_state(array_prepend(stack, ""), scopes))
            .when((token == ")") & (size(stack) > 1), closed_state)
            .otherwise(make_state(append_to_top(stack, token), scopes))
        )

    def finish(acc: Column) -> Column:
        return concat(
            acc["levels"],
            transform(acc["stack"], lambda _, i: peek_scope(pop(acc["stack"], i))),
        )

    initial = make_state(lit([""]), array()).cast(
        "struct<stack: array<string>, levels: array<struct<text: string, named_queries: array<string>>>>"
    )
    return aggregate(
        regexp_extract_all(sanitized_sql, lit(r'[()]|(?:"[^"]*+"|[^()])++'), 0),
        initial,
        consume,
        finish,
    )


def _extract_identifiers(text: Column, pattern: str) -> Column:
    return transform(regexp_extract_all(text, lit(pattern)), _normalize_identifier)


def _normalize_identifier(name: Column) -> Column:
    """Apply the database's case folding: unquote quoted identifiers, preserving case, and lowercase the rest."""
    return when(
        name.startswith('"'), regexp_replace(name, r'\A"|"\z|"(")', "$1")
    ).otherwise(lower(name))
