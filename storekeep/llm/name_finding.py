"""Linear-time detection of personal names in text.

Any short sequence of capitalised words may be a name. It is recognised by a title, by context cues before or after
it, by a common given name, surname or surname suffix, or by a matching e-mail address. Other sequences are only
candidates, which another document in the corpus may confirm.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import takewhile
from typing import NamedTuple

from storekeep.llm import name_words as words
from storekeep.llm.scripts import (
    ACCENTS,
    UPPERCASE_LETTERS,
    HAN,
    LOWERCASE_LETTERS,
    WORD_CHARACTER,
    detect_script,
)

GIVEN_NAME, SURNAME = "given_name", "surname"

_MAX_SURNAMES = 3
_CONTEXT_CHARS = 32


def _lowercase_word_set(*word_lists: str) -> set[str]:
    return set(" ".join(word_lists).lower().split())


_GENDER_OF_NAME = {
    name: gender
    for gender, names in words.GIVEN_NAMES.items()
    for name in _lowercase_word_set(names)
}
_GENDER_OF_TITLE = {
    title: gender
    for gender, titles in words.TITLES.items()
    for title in _lowercase_word_set(titles)
}
_SURNAMES = _lowercase_word_set(words.SURNAMES)
_SURNAME_ENDINGS = tuple(words.SURNAME_ENDINGS.split())
_THINGS = _lowercase_word_set(words.NON_PERSON_WORDS)
_PLACES = _lowercase_word_set(words.PLACE_WORDS)
_NAME_STOPWORDS = _lowercase_word_set(
    words.STOPWORDS, words.WORDS_BEFORE, *words.TITLES.values(), "jr"
)

_AFTER_CAPITAL = (
    f"(?:[{LOWERCASE_LETTERS}{ACCENTS}]++|[{UPPERCASE_LETTERS}{ACCENTS}]++)"
)
_WORD = re.compile(
    rf"[{UPPERCASE_LETTERS}](?<!{WORD_CHARACTER}.)(?<!{WORD_CHARACTER}-.)(?:(?:(?<=[OD])['’]|(?<=M)a?c)[{UPPERCASE_LETTERS}])?"
    rf"{_AFTER_CAPITAL}(?:-[{UPPERCASE_LETTERS}]{_AFTER_CAPITAL})*+(?!{WORD_CHARACTER})"
)
_NAME_SEPARATOR = re.compile(
    rf"[ \xa0](?:[{UPPERCASE_LETTERS}]\.? ){{0,2}}(?:(?:{words.PARTICLES}) )?"
)
_TITLES = re.compile(rf"\b(?:(?:{'|'.join(_GENDER_OF_TITLE)})\.? )+\Z")
_INTRODUCTION = re.compile(rf"\b(?:{words.INTRODUCTIONS}) \Z")
_NAME_PREFIX_ENDINGS = (
    *_GENDER_OF_TITLE,
    *words.INTRODUCTIONS.split("|"),
    *words.PARTICLES.split("|"),
)
_CUE_BEFORE = re.compile(
    rf"\b(?:{'|'.join(words.WORDS_BEFORE.split())}|{words.PHRASES_BEFORE})[,:]?\s+\Z"
)
_CUE_AFTER = re.compile(
    rf",? (?:(?:{words.PHRASES_AFTER})\b|[<(][\w.+-]+@)|, [1-9][0-9],"
)
_NAME_IN_EMAIL = re.compile(r"(?<!\w)([^\W\d_]++)[._]([^\W\d_]++)[0-9]*+@")
_HAN_SURNAME = f"(?P<surname>[{words.HAN_SURNAMES}])"
_HAN_GIVEN = f"(?P<given>[{HAN}]{{1,2}}?)"
_HAN_NAMES = [
    re.compile(f"{_HAN_SURNAME}{_HAN_GIVEN}??(?P<title>{'|'.join(words.HAN_TITLES)})"),
    re.compile(f"(?:我叫|姓名[:：] ?){_HAN_SURNAME}{_HAN_GIVEN}(?![{HAN}])(?P<title>)"),
]

# Prefilter: a text that does not match this pattern contains no detectable name.
NAME_HINT = "|".join(
    [
        rf"(?:[{UPPERCASE_LETTERS}][^\s.,;:!?]+|(?i:{'|'.join(_GENDER_OF_TITLE)}|{words.INTRODUCTIONS})\.?)"
        rf"[ \xa0](?:(?:{words.PARTICLES}) )?[{UPPERCASE_LETTERS}]",
        *(*words.HAN_TITLES, "我叫", "姓名"),
    ]
)


class NamePart(NamedTuple):
    """The span of a given name or surname. ``style`` holds the script, plus the gender for a given name."""

    start: int
    end: int
    kind: str
    style: str


class Name(NamedTuple):
    """The ordered parts of a name. If not ``recognised``, the name is a candidate and has exactly two parts."""

    parts: list[NamePart]
    recognised: bool


def find_names(text: str) -> Iterator[Name]:
    """Yield the names and candidates in a text. Middle names, patronymics and second surnames count as surnames."""
    email_names = set(_NAME_IN_EMAIL.findall(text.lower())) if "@" in text else set()
    for tokens in _rows(text):
        left_context = text[
            max(0, tokens[0].start() - _CONTEXT_CHARS) : tokens[0].start()
        ]
        end = tokens[-1].end()
        if len(tokens) > 1 or left_context.rstrip(". ").lower().endswith(
            _NAME_PREFIX_ENDINGS
        ):
            yield from _extract_names(
                tokens,
                left_context,
                text[end : end + _CONTEXT_CHARS].lower(),
                email_names,
            )
    for name in (match for pattern in _HAN_NAMES for match in pattern.finditer(text)):
        style = f"han {words.HAN_TITLES.get(name['title'], 'unknown')}"
        given_parts = (
            [NamePart(*name.span("given"), GIVEN_NAME, style)] if name["given"] else []
        )
        yield Name(
            [NamePart(*name.span("surname"), SURNAME, "han"), *given_parts], True
        )


def find_known_names(
    text: str, known_names: Mapping[str, object]
) -> Iterator[tuple[int, int, object]]:
    """Yield ``(start, end, value)`` for each capitalised word whose lowercase form is a key of ``known_names``."""
    for word in _WORD.finditer(text) if known_names else ():
        if (lowered := word[0].lower()) in known_names:
            yield *word.span(), known_names[lowered]


def _rows(text: str) -> Iterator[list[re.Match]]:
    """Yield each maximal sequence of capitalised words that could form a single name.

    Once a sequence has two words, it ends before a given name that follows a surname, an abbreviation, or a word that
    also appears in lowercase in the text.
    """
    tokens, vocabulary = [], set(text.split())
    for word in _WORD.finditer(text):
        if (lowered := word[0].lower()) in _NAME_STOPWORDS:
            continue
        is_boundary = len(tokens) > 1 and (
            _is_given_name(word) > _is_given_name(tokens[-1])
            or (
                lowered not in _THINGS
                and (
                    lowered in vocabulary
                    or word[0].isupper() != tokens[-1][0].isupper()
                )
            )
        )
        if is_boundary or (
            tokens
            and not _NAME_SEPARATOR.fullmatch(text, tokens[-1].end(), word.start())
        ):
            yield tokens
            tokens = []
        tokens.append(word)
    if tokens:
        yield tokens


def _extract_names(
    tokens: list[re.Match],
    left_context: str,
    right_context: str,
    email_names: set[tuple[str, str]],
) -> Iterator[Name]:
    lowered = [word[0].lower() for word in tokens]
    prefix = re.sub(rf" (?:{words.PARTICLES}) \Z", " ", left_context)
    title_match = _TITLES.search(prefix.lower())
    if title_match and (
        prefix[-len(title_match[0])].isupper() or not title_match[0].isascii()
    ):
        gender = min(
            _GENDER_OF_TITLE[title] for title in re.findall(r"\w+", title_match[0])
        )
        yield _name(tokens, gender, has_given=len(tokens) > 1)
    elif _INTRODUCTION.search(left_context.lower()):
        yield _name(tokens)
    elif len(tokens) > 1 and lowered[-1] not in _THINGS and lowered[0] not in _PLACES:
        given_index = next(
            (i for i, word in enumerate(tokens[:-1]) if _is_given_name(word)), None
        )
        has_known_surname = lowered[-1] in _SURNAMES or lowered[-1][1:].endswith(
            _SURNAME_ENDINGS
        )
        has_cue = (
            _CUE_BEFORE.search(left_context.lower())
            or _CUE_AFTER.match(right_context)
            or (lowered[0], lowered[-1]) in email_names
        )
        if given_index is not None:
            yield _name(tokens[0 if has_cue and len(tokens) == 3 else given_index :])
        elif len(set(lowered)) == len(tokens) <= 3 and (has_known_surname or has_cue):
            yield _name(tokens)
        else:
            pairs = {
                (a[0], b[0]): [a, b]
                for offset in (2, 1)
                for a, b in zip(tokens, tokens[offset:], strict=False)
            }
            yield from (
                _name(pair)._replace(recognised=False)
                for (a, b), pair in pairs.items()
                if a != b
            )


def _name(
    tokens: list[re.Match], gender: str = "unknown", has_given: bool = True
) -> Name:
    """Build a name by splitting the tokens into given names and surnames.

    With ``has_given``, the first token is a given name, as are any common given names directly after it, excluding
    the last token.
    """
    given_names = (
        [*tokens[:1], *takewhile(_is_given_name, tokens[1:-1])] if has_given else []
    )
    parts = [
        NamePart(
            *word.span(),
            GIVEN_NAME,
            f"{detect_script(word[0])} {_infer_gender(word[0], gender)}",
        )
        for word in given_names
    ]
    surnames = tokens[len(given_names) : len(given_names) + _MAX_SURNAMES]
    return Name(
        [
            *parts,
            *(
                NamePart(*word.span(), SURNAME, detect_script(word[0]))
                for word in surnames
            ),
        ],
        True,
    )


def _is_given_name(word: re.Match) -> bool:
    return word[0].lower().partition("-")[0] in _GENDER_OF_NAME


def _infer_gender(name: str, fallback_gender: str) -> str:
    """Look up a name's gender, falling back to the title's gender and then, for Russian names, the last letter."""
    if fallback_gender == "unknown" and detect_script(name) == "cyrillic":
        fallback_gender = "female" if name[-1].lower() in "ая" else "male"
    return _GENDER_OF_NAME.get(name.lower().partition("-")[0], fallback_gender)
