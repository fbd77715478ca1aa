"""Detect street addresses in text and generate format-preserving surrogates.

An address is identified by its house number and street name. The street type is preserved, so
"12 Oak Street" and "12 Oak St" get the same surrogate, and "12 Oak Road" still differs from both.
"""

import re
from random import Random

from storekeep.llm.names import make_surname, write_name
from storekeep.llm.scripts import WORD_CHARACTER, detect_script

# Street types, grouped by each language's address format.
_ENGLISH = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Terrace"
_FRENCH = "rue|avenue|boulevard|impasse|allée|chemin|quai"
_GERMAN = "straße|strasse|str|gasse|allee|weg|platz"
_SPANISH_OR_RUSSIAN = "calle|avenida|paseo|plaza|улица|ул|проспект|переулок"
# Particles that may precede a street name, and affixes that may accompany a house number.
_PARTICLE = "de|del|des|du|la|las|le|los|d|l"
_NUMBER_AFFIXES = "bis|д|дом"

_WORD = "[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]{1,30}"
_NAME = f"(?:(?:{_PARTICLE})[ ']){{0,2}}{_WORD}(?:[ -]{_WORD}){{0,2}}"
_NUMBER = "[1-9][0-9]{0,4}[A-Za-z]?"
_ADDRESS_FORMATS = [
    rf"{_NUMBER} {_NAME} (?:{_ENGLISH})",
    rf"{_NUMBER}(?: bis)?,? (?i:{_FRENCH}) {_NAME}",
    rf"(?:{_WORD}-){{0,2}}{_WORD}(?:{_GERMAN}|[ -](?:{_GERMAN.title()}))(?:(?<=tr)\.)? {_NUMBER}",
    rf"(?i:{_SPANISH_OR_RUSSIAN}|ул\.) {_NAME},? (?:д\. ?|дом )?{_NUMBER}",
]
ADDRESS_PATTERN = rf"(?<!{WORD_CHARACTER})(?<![0-9][.,])({'|'.join(_ADDRESS_FORMATS)})(?!{WORD_CHARACTER}|[.,:-][0-9])"
# Prefilter: a text that does not match this pattern contains no address.
ADDRESS_HINT = rf"(?i:[0-9][^\n.]* (?:{_ENGLISH}|{_FRENCH})|(?:{_GERMAN}|{_SPANISH_OR_RUSSIAN})[^\n]*[0-9])"

_ADDRESS_KEYWORDS = "|".join(
    [_ENGLISH, _FRENCH, _GERMAN, _SPANISH_OR_RUSSIAN, _PARTICLE, _NUMBER_AFFIXES]
)
_NUMBER_OR_NAME = re.compile(
    rf"(?i)[0-9]+|\b(?!(?:{_ADDRESS_KEYWORDS})\b)[^\W\d_]+?(?=(?:{_GERMAN})?\b)"
)


def plain_address(written: str) -> str:
    """Normalize an address to its house number and street name words, lowercased and in their original order."""
    return " ".join(_NUMBER_OR_NAME.findall(written)).lower()


def address_style(address: str) -> str:
    """Return a normalized address's style: the digit count of its house number and the script of each word."""
    return " ".join(
        str(len(part)) if part.isdigit() else detect_script(part.title())
        for part in address.split()
    )


def make_address(style: str, random: Random, extra: int) -> str:
    """Generate a normalized address in the given style. ``extra`` lengthens its words, or its number if it has no words."""
    extra_digits = extra if style.isdigit() else 0

    def generate_number(length: int) -> str:
        return str(random.choices(range(10 ** (length - 1), 10**length))[0])

    parts = style.split()
    return " ".join(
        (
            generate_number(int(p) + extra_digits)
            if p.isdigit()
            else make_surname(p, random, extra)
        )
        for p in parts
    )


def write_address(address: str, like: str) -> str:
    """Replace the house number and street name in ``like`` with those of the normalized ``address``."""
    parts = iter(address.split())
    return _NUMBER_OR_NAME.sub(lambda match: write_name(next(parts), match[0]), like)
