"""Letters by Unicode script, for use inside regex character classes in both ``re`` and Arrow."""

import re

HAN = "\u3400-\u9fff"
# Thai, kana, Han and Hangul. These scripts do not require a space between a word and a number or an address.
UNSPACED = f"\u0e00-\u0e7f\u3040-\u30ff{HAN}\uac00-\ud7af"
ACCENTS = "\u0300-\u036f"

_UNICODE_BLOCKS = (
    range(0x41, 0x7B),
    range(0xC0, 0x250),
    range(0x400, 0x500),
    range(0x1E00, 0x1F00),
)
_LATIN_AND_CYRILLIC = [
    chr(code_point) for block in _UNICODE_BLOCKS for code_point in block
]
UPPERCASE_LETTERS = "".join(filter(str.isupper, _LATIN_AND_CYRILLIC))
LOWERCASE_LETTERS = "".join(filter(str.islower, _LATIN_AND_CYRILLIC))

# For ``re`` only: matches a word character outside the unspaced scripts, for word boundary checks.
WORD_CHARACTER = rf"[^\W{UNSPACED}]"


def detect_script(word: str) -> str:
    """Classify a word as 'han', 'cyrillic' or 'latin' by its first character."""
    return (
        "han"
        if re.match(f"[{HAN}]", word)
        else "cyrillic" if re.match("[\u0400-\u04ff]", word) else "latin"
    )
