"""Text normalization expressions. Blank strings become null."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Russian alphabet and its passport transliteration (ICAO Doc 9303); "-" marks a dropped letter.
_CYRILLIC = "а б в г д е ё ж з и й к л м н о п р с т у ф х ц ч ш щ ъ ы ь э ю я"
_ROMANISED = (
    "a b v g d e e zh z i i k l m n o p r s t u f kh ts ch sh shch ie y - e iu ia"
)

# Latin letters with no Unicode decomposition into a base letter and an accent.
_SPECIAL_LETTERS = {
    "ß": "ss",
    "æ": "ae",
    "ø": "o",
    "đ": "d",
    "ı": "i",
    "ł": "l",
    "œ": "oe",
}

# Map alternative romanisations of the same sound to one spelling.
_PHONETIC_REPLACEMENTS = {"j": "i", "y": "i", "w": "v", "x": "ks", "kh": "h", "ph": "f"}


def _build_transliteration_map() -> dict[str, str]:
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xE0, 0x180))
    }
    unaccented = {
        letter: base
        for letter, base in base_letters.items()
        if base in string.ascii_lowercase
    }
    romanised = {
        letter: latin.strip("-")
        for letter, latin in zip(_CYRILLIC.split(), _ROMANISED.split(), strict=True)
    }
    return {**unaccented, **_SPECIAL_LETTERS, **romanised}


def _transliterate(text: Column, replacements: dict[str, str]) -> Column:
    char_map = {
        old: new for old, new in replacements.items() if len(old) == len(new) == 1
    }
    for old, new in replacements.items():
        if old not in char_map:
            text = F.replace(text, F.lit(old), F.lit(new))
    return F.translate(text, "".join(char_map), "".join(char_map.values()))


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def null_if_blank(text: Column | str) -> Column:
    """Return null if the text is empty or contains only spaces; otherwise return it unchanged."""
    return F.when(F.trim(text) != "", F.col(text) if isinstance(text, str) else text)


def normalize_category(product_type: Column | str) -> Column:
    """Trim and lowercase a product type."""
    return _null_if_empty(F.lower(F.trim(product_type)))


def normalize_email(email: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters."""
    return _null_if_empty(
        F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase)
    )


def canonicalize_email(email: Column | str) -> Column:
    """Lowercase an email address and strip whitespace, any "+tag" and local-part separators; null if invalid."""
    cleaned = F.regexp_replace(F.lower(email), r"\s|\+[^@]*(?=@)|[._-](?=[^@]*@)", "")
    return _null_if_empty(F.regexp_extract(cleaned, "^[^@]+@[^@]+$", 0))


def normalize_words(text: Column | str) -> Column:
    """Normalize the script, accents, case and punctuation of a name or address.

    Common romanisation variants are also unified: "Юлия", "Yuliya" and "Julia" all become "iulia".
    """
    latin = _transliterate(
        F.regexp_replace(F.lower(text), r"[\p{M}'’]", ""), _build_transliteration_map()
    )
    collapsed = F.regexp_replace(
        _transliterate(latin, _PHONETIC_REPLACEMENTS), r"(\p{L})(?=\1)", ""
    )
    return _null_if_empty(F.trim(F.regexp_replace(collapsed, r"[^\p{L}\p{N}]+", " ")))
