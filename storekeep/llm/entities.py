"""Entity types for PII and secrets, with their detection, normalization and surrogate generation rules."""

import ipaddress
import re
from bisect import bisect
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from storekeep.llm.name_finding import (
    GIVEN_NAME,
    NAME_HINT,
    SURNAME,
    find_names,
    find_known_names,
)
from storekeep.llm.names import (
    make_given_name,
    make_surname,
    plain_name,
    plain_surname,
    write_name,
    write_surname,
)
from storekeep.llm.scripts import HAN, UNSPACED, WORD_CHARACTER
from storekeep.llm.streets import (
    ADDRESS_HINT,
    ADDRESS_PATTERN,
    address_style,
    make_address,
    plain_address,
    write_address,
)


def _letters_in_range(first: str, last: str) -> str:
    return "".join(filter(str.isalpha, map(chr, range(ord(first), ord(last) + 1))))


# In a format mask, these control characters are placeholders for any character of their alphabet. Others are literals.
_DIGIT, _NONZERO, _LOWER, _UPPER, _HEX = "\x01\x02\x03\x04\x05"
# The first and last letters of Cyrillic, Greek, Hebrew, Arabic, Devanagari, Thai, Hiragana, Katakana, Han and Hangul.
_OTHER_SCRIPTS = [
    *(
        "\u0430\u044f",
        "\u0410\u042f",
        "\u03b1\u03c9",
        "\u05d0\u05ea",
        "\u0627\u064a",
        "\u0905\u0939",
        "\u0e01\u0e2e",
    ),
    *("\u3041\u3096", "\u30a1\u30fa", "\u4e00\u9fa5", "\uac00\ud7a3"),
]
_ALPHABETS = {
    _DIGIT: digits,
    _NONZERO: digits[2:],
    _LOWER: ascii_lowercase,
    _UPPER: ascii_uppercase,
    _HEX: digits + "abcdef",
    **{
        chr(code_point): _letters_in_range(*bounds)
        for code_point, bounds in enumerate(_OTHER_SCRIPTS, 0x0E)
    },
}
_CHARACTER_CLASSES = sorted(
    (letters[0], placeholder)
    for placeholder, letters in _ALPHABETS.items()
    if placeholder not in _NONZERO + _HEX
)

# Access key prefixes of widely used services, and keywords that precede a secret.
_KEY_PREFIX = "AKIA|ASIA|AIza|gh[opsu]_|xox[abp]-|sk-|[sr]k_live_"
_SECRET_WORD = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key"
_NOT_IN_SECRET = rf"""\s"'{UNSPACED}\u3000-\u303f\uff00-\uffef"""
_SECRETS = [
    rf"\b((?:{_KEY_PREFIX})[\w-]{{16,}})",
    rf"""(?i:{_SECRET_WORD})["']?(?:[ \t]?=[ \t]?["']?|:[ \t]?(?:["']|(?=[\w+/=-]{{20}}|\S{{0,19}}[0-9])))"""
    rf"([^{_NOT_IN_SECRET}]{{5,}}[^{_NOT_IN_SECRET}.,;])",
    r"\b(?i:bearer|authorization: basic) (?=[\w.~+/-]{20}|[\w.~+/-]{0,19}[0-9=])([\w.~+/-]{7,}[\w~+/-]=*)",
    r"(?<![\w-])(eyJ[\w-]{8,}+\.[\w-]++\.[\w-]++)",
    r"://([^\s:/@]*+):([^\s/@]++)@",
    r"PRIVATE KEY(?: BLOCK)?-----(?:((?:[^-]++|-(?!----))++)-----END[A-Z ]*+|((?:\s++[\w+/=]{16,}+)++))",
]
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# Email addresses are matched outwards from the @, so the mailbox pattern runs on reversed text. Scripts without spaces
# have no boundary before the mailbox or after the domain, so cap the mailbox length and require a known TLD.
_MAILBOX = re.compile(
    rf"(?:{WORD_CHARACTER}|[.+%-])++|[{HAN}]{{1,3}}|[{UNSPACED}]{{1,8}}"
)
_UNSPACED_TLDS = "中国|中國|公司|网络|网址|香港|台湾|台灣|日本|コム|みんな|한국|ไทย"
_LABEL = rf"(?:(?:{WORD_CHARACTER}|-)++|[{UNSPACED}]++)"
_DOMAIN = re.compile(rf"@(?:{_LABEL}\.)+(?:[^\W\d_{UNSPACED}]{{2,}}|{_UNSPACED_TLDS})")


def _identity(value: str, *_) -> str:
    return value


def _make_span_finder(
    pattern: str, flags: re.RegexFlag = re.ASCII
) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Build a function that yields the spans of a pattern's non-empty capture groups.

    Word boundaries are ASCII-only by default, so a number still matches when adjacent to text in another script.
    """
    compiled = re.compile(pattern, flags)
    groups = range(1, compiled.groups + 1)
    return lambda text: (
        match.span(group)
        for match in compiled.finditer(text)
        for group in groups
        if match[group]
    )


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    previous_end = 0
    for domain in _DOMAIN.finditer(text):
        if mailbox := _MAILBOX.match(text[previous_end : domain.start()][::-1]):
            yield domain.start() - mailbox.end(), domain.end()
        previous_end = domain.end()


def _to_format_mask(value: str) -> str:
    """Convert a value to a format mask. Unlisted letters, such as accented ones, use the nearest preceding alphabet."""
    return "".join(
        (
            _CHARACTER_CLASSES[bisect(_CHARACTER_CLASSES, (char, "\x7f")) - 1][1]
            if char.isalnum()
            else char
        )
        for char in value
    )


def _fill(mask: str, random: Random, extra: int) -> str:
    """Fill a mask with random characters, repeating its last placeholder ``extra`` more times."""
    last_index = max(
        (index for index, char in enumerate(mask) if char in _ALPHABETS),
        default=len(mask),
    )
    extended_mask = (
        mask[:last_index]
        + (mask[last_index : last_index + 1] or _LOWER) * extra
        + mask[last_index:]
    )
    return "".join(
        random.choices(_ALPHABETS[char])[0] if char in _ALPHABETS else char
        for char in extended_mask
    )


def _strip_separators(written: str) -> str:
    return re.sub(r"\W", "", written)


def _copy_separators(value: str, like: str) -> str:
    """Format ``value`` with the separators used in ``like``."""
    chars = iter(value)
    return re.sub(r"\w", lambda _: next(chars), like) + "".join(chars)


def _email_style(address: str) -> str:
    prefix, _, tld = address.rpartition(".")
    return f"{_to_format_mask(prefix)}.{tld}"


def _match_case(value: str, like: str) -> str:
    return "".join(
        new.upper() if old.isupper() else new
        for new, old in zip(value, like.ljust(len(value)))
    )


def _secret_style(secret: str) -> str:
    if re.fullmatch("[0-9a-f]{16,}", secret):
        return _HEX * len(secret)
    prefix = re.match(f"{_KEY_PREFIX}|", secret)[0]
    return prefix + _to_format_mask(secret.removeprefix(prefix))


def _luhn_sum(number: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(number))
    )


def _make_card(style: str, random: Random, extra: int) -> str:
    payload = _fill(style, random, extra)
    return payload + str(-_luhn_sum(payload + "0") % 10)


def _iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _make_iban(style: str, random: Random, extra: int) -> str:
    iban = _fill(style, random, extra)
    return f"{iban[:2]}{98 - _iban_remainder(iban):02d}{iban[4:]}"


def _make_ssn(style: str, random: Random, extra: int) -> str:
    """Generate an SSN with no all-zero part and an area number below 900, excluding 666."""
    area, group, serial = (
        random.choices(range(1, end))[0] for end in (899, 100, 10_000)
    )
    return f"{area + (area >= 666):03d}{group:02d}{serial:04d}"


def _make_ipv4(style: str, random: Random, extra: int) -> str:
    """Generate an IPv4 address that preserves each octet's digit count.

    A nonzero ``extra`` allows any octet, for when addresses of the original format are scarce.
    """
    ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(random.choices(range(256) if extra else ranges_by_length[len(octet)])[0])
        for octet in style.split(".")
    )


def _is_ipv6(written: str) -> bool:
    try:
        return (
            ipaddress.IPv6Address(written).packed[0] != 0
            and len(re.findall(r"\w+", written)) > 2
        )
    except ValueError:
        return False


@dataclass(frozen=True)
class EntityType:
    """Detection and surrogate generation rules for one type of entity.

    ``hint`` is a prefilter regex: a text that does not match it contains no such entity. ``find`` returns candidate
    spans in linear time, and ``is_real`` rejects false positives. ``value`` normalizes a mention to its canonical
    form. ``style`` extracts the format that a surrogate preserves, ``make`` generates a random value in that format,
    extended by ``extra`` where the format allows, and ``write`` renders it to match a given mention.
    """

    hint: str
    find: Callable[[str], Iterable[tuple[int, int]]] | None = None
    is_real: Callable[[str], bool] = bool
    value: Callable[[str], str] = _identity
    style: Callable[[str], str] = _to_format_mask
    make: Callable[[str, Random, int], str] = _fill
    write: Callable[[str, str], str] = _identity


ENTITY_TYPES = {
    "email": EntityType(
        "@", _find_email_spans, value=str.lower, style=_email_style, write=_match_case
    ),
    "secret": EntityType(
        rf"{_KEY_PREFIX}|(?i:{_SECRET_WORD}|bearer |: basic )|eyJ|://\S*@|PRIVATE KEY",
        _make_span_finder("|".join(_SECRETS)),
        style=_secret_style,
    ),
    "iban": EntityType(
        "[A-Z]{2}[0-9]{2}",
        _make_span_finder(
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b"
        ),
        is_real=lambda written: _iban_remainder(_strip_separators(written)) == 1,
        value=_strip_separators,
        style=lambda iban: f"{iban[:2]}00{_to_format_mask(iban[4:])}",
        make=_make_iban,
        write=_copy_separators,
    ),
    "card": EntityType(
        "[0-9][0-9 -]{11}[0-9]",
        _make_span_finder(
            r"\b(?<!\d\.)(?=[2-6])(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b"
        ),
        is_real=lambda written: _luhn_sum(_strip_separators(written)) % 10 == 0,
        value=_strip_separators,
        style=lambda number: number[0] + _to_format_mask(number[1:-1]),
        make=_make_card,
        write=_copy_separators,
    ),
    "ssn": EntityType(
        "[0-9]-[0-9]{2}-[0-9]{4}",
        _make_span_finder(
            r"(?<![\w-])((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![\w-])"
        ),
        value=_strip_separators,
        make=_make_ssn,
        write=_copy_separators,
    ),
    # The country code is left unchanged, so a number maps to the same entity with or without it.
    "phone": EntityType(
        r"[0-9]{3}[ .-][0-9]{4}|\+[0-9]",
        _make_span_finder(
            r"(?:\+1[ .-]?|(?<![\w.+-]))(\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4})\b"
            r"|(?<![\w+])\+(?:[17]|[2-9][0-9])[ .-]?([0-9](?:[ .-]?[0-9]){7,11})\b"
        ),
        value=_strip_separators,
        style=lambda number: _NONZERO + _to_format_mask(number[1:]),
        write=_copy_separators,
    ),
    "ipv4": EntityType(
        r"[0-9]\.[0-9]+\.[0-9]",
        _make_span_finder(rf"\b(?<![0-9]\.)({_OCTET}(?:\.{_OCTET}){{3}})\b(?!\.[0-9])"),
        make=_make_ipv4,
    ),
    "ipv6": EntityType(
        "[0-9A-Fa-f]{4}:[0-9A-Fa-f:]",
        _make_span_finder(
            r"(?<![\w:])([0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?<!\w:)(?!\w)"
        ),
        is_real=_is_ipv6,
        value=str.lower,
        style=lambda address: address[:4] + re.sub(r"\w", _HEX, address[4:]),
        write=lambda value, like: value.upper() if like.isupper() else value,
    ),
    "street": EntityType(
        ADDRESS_HINT,
        _make_span_finder(ADDRESS_PATTERN, re.UNICODE),
        value=plain_address,
        style=address_style,
        make=make_address,
        write=write_address,
    ),
    GIVEN_NAME: EntityType(
        NAME_HINT, value=plain_name, make=make_given_name, write=write_name
    ),
    SURNAME: EntityType(
        NAME_HINT, value=plain_surname, make=make_surname, write=write_surname
    ),
}
_HINTS = sorted({entity_type.hint for entity_type in ENTITY_TYPES.values()})


class Mention(NamedTuple):
    """An entity occurrence in a text, with its character span (end exclusive).

    A name part may carry the ``full_name`` it forms with another part. If ``recognised`` is false, the mention counts
    as PII only when other texts confirm that full name.
    """

    start: int
    end: int
    kind: str
    value: str
    style: str
    full_name: str | None = None
    recognised: bool = True


def may_contain_entities(texts: pa.Array) -> pa.Array:
    """Return False for each text that cannot contain an entity. This single regex scan filters out most texts."""
    return pc.match_substring_regex(texts, "|".join(_HINTS)).fill_null(False)


def find_mentions_batch(texts: pa.Array) -> list[list[Mention] | None]:
    """Run :func:`find_mentions` on each text that passes :func:`may_contain_entities`; return None for the others."""
    row_indices = pc.indices_nonzero(may_contain_entities(texts))
    candidates = texts.take(row_indices)
    mentions_by_row = [None] * len(texts)
    hint_matches = {
        hint: pc.match_substring_regex(candidates, hint).to_pylist() for hint in _HINTS
    }
    for index, (row, text) in enumerate(
        zip(row_indices.to_pylist(), candidates.to_pylist(), strict=True)
    ):
        mentions_by_row[row] = list(
            find_mentions(
                text,
                [
                    name
                    for name, entity_type in ENTITY_TYPES.items()
                    if hint_matches[entity_type.hint][index]
                ],
            )
        )
    return mentions_by_row


def find_mentions(
    text: str, type_names: Collection[str] = tuple(ENTITY_TYPES)
) -> Iterator[Mention]:
    """Yield the mentions of the given entity types, including unconfirmed candidates. Spans may overlap."""
    for name in type_names:
        for start, end in (
            entity_type.find(text) if (entity_type := ENTITY_TYPES[name]).find else ()
        ):
            if entity_type.is_real(written := text[start:end]):
                yield Mention(
                    start,
                    end,
                    name,
                    value := entity_type.value(written),
                    entity_type.style(value),
                )
    for parts, recognised in find_names(text) if SURNAME in type_names else ():
        values = [
            ENTITY_TYPES[part.kind].value(text[part.start : part.end]) for part in parts
        ]
        for part, value in zip(parts, values, strict=True):
            full_name = f"{values[0]} {value if part.kind == SURNAME else values[-1]}"
            yield Mention(
                part.start,
                part.end,
                part.kind,
                value,
                part.style,
                full_name,
                recognised,
            )


def expand_mentions(text: str, mentions: Iterable[Mention]) -> list[Mention]:
    """Add standalone and uppercase occurrences of known name parts, and return sorted, non-overlapping mentions.

    Overlaps resolve to the earliest mention. Ties prefer secrets, then the longest span.
    """
    candidates, selected = sorted(mentions), []
    name_parts = {
        text[m.start : m.end].lower(): m
        for m in reversed(candidates)
        if m.kind in (GIVEN_NAME, SURNAME)
    }
    candidates += (
        part._replace(start=start, end=end)
        for start, end, part in find_known_names(text, name_parts)
    )
    for mention in sorted(
        candidates,
        key=lambda mention: (mention.start, mention.kind != "secret", -mention.end),
    ):
        if not selected or mention.start >= selected[-1].end:
            selected.append(mention)
    return selected
