"""Text extraction from the scheduler's generated HTML pages, which are not well-formed XML.

When a closing tag is missing, the pattern consumes the rest of the page, so truncated pages parse in linear time.
"""

import re
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    conv,
    format_string,
    length,
    lit,
    nullifzero,
    position,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    transform,
    when,
)

from storekeep.functions.text import collapse_whitespace, null_to_empty

_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_PIECE = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])"""
_TAG_END = rf"{_ATTRIBUTE_PIECE}*+>"

_COMMENT_OR_SCRIPT = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|script{_NAME_END}.*?(?:</script\s*>|\z))"
)
_ROW = rf"(?is)<tr{_NAME_END}{_TAG_END}(?:(.*?)</tr\s*>|.*)"
# A cell's closing tag is optional. A cell interrupted by a new row is treated as malformed and skipped.
_CELL = rf"(?is)<td{_NAME_END}{_TAG_END}((?:[^<]++|<(?!(?:/?td|tr)[\s/>]))*+)(?!<tr)"
_TAG = rf"<[/!?]?[A-Za-z]{_TAG_END}"

# Pack each entity and its one or two characters into one lookup string, which keeps query plans far smaller than a
# map would. Lookups scan from the start, so the common pre-HTML5 entities come first.
_NAMED_ENTITIES = {
    f"{name};": chr(code)
    for name, code in sorted(name2codepoint.items(), key=lambda entity: entity[1])
} | html5
_ENTITIES = "".join(
    f"&{name}{text}\0" for name, text in _NAMED_ENTITIES.items() if name.endswith(";")
)


def _strip_comments_and_scripts(page: Column) -> Column:
    """Remove HTML comments and scripts from a page."""
    return regexp_replace(page, _COMMENT_OR_SCRIPT, "")


def decode_entities(text: Column) -> Column:
    """Decode numeric entities and all named HTML5 entities in a single pass, leaving other text unchanged."""
    lookup = lit(_ENTITIES)

    def decode_token(token: Column) -> Column:
        digits = btrim(token, lit("&#xX;"))
        code_point = (
            when(token.rlike(r"\A&#[xX]\p{XDigit}{1,7};"), conv(digits, 16, 10))
            .when(token.rlike(r"\A&#[0-9]{1,8};"), digits)
            .cast("int")
        )
        is_valid_code_point = code_point.between(0, 0xD7FF) | code_point.between(
            0xE000, 0x10FFFF
        )
        numeric_match = when(is_valid_code_point, format_string("%c", code_point))
        named_match = substr(
            lookup, nullifzero(position(token, lookup)) + length(token), lit(2)
        )
        is_entity = token.startswith("&") & token.endswith(";")
        return coalesce(
            when(
                is_entity,
                coalesce(numeric_match, substring_index(named_match, "\0", 1)),
            ),
            token,
        )

    return array_join(
        transform(regexp_extract_all(text, lit(r"&#?\w++;|[^&]++|&"), 0), decode_token),
        "",
    )


def plain_text(markup: Column) -> Column:
    """Convert HTML to plain text: strip tags, decode entities and collapse whitespace. Returns '' for null."""
    text = regexp_replace(null_to_empty(markup), _TAG, "")
    return collapse_whitespace(
        when(markup.contains("&"), decode_entities(text)).otherwise(text)
    )


def extract_table_rows(page: Column) -> Column:
    """Extract the inner HTML of each ``<tr>`` outside comments and scripts. An unclosed row yields ''."""
    return regexp_extract_all(_strip_comments_and_scripts(page), lit(_ROW))


def row_cells(row: Column) -> Column:
    """Extract the inner HTML of each ``<td>`` in a table row."""
    return regexp_extract_all(row, lit(_CELL))


def extract_paragraphs(page: Column, id_prefix: str) -> Column:
    """Extract the inner HTML of each visible ``<p>`` whose id starts with ``id_prefix``, or '' if it is unclosed."""
    id_attribute = r"\sid\s*="
    tag_start = (
        rf"""<p(?=\s)(?:(?!{id_attribute}){_ATTRIBUTE_PIECE})*+{id_attribute}\s*["']?"""
    )
    pattern = (
        rf"(?is){tag_start}(?-i:{re.escape(id_prefix)}){_TAG_END}(?:(.*?)</p\s*>|.*)"
    )
    return regexp_extract_all(_strip_comments_and_scripts(page), lit(pattern))
