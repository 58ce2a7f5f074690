"""Numeric string parsing and name normalization."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(20,2)"

# Match only strings that fit decimal(20,2) and int without rounding or overflow.
_AMOUNT_PATTERN = r"\A[+-]?[0-9]{1,18}(?:[.][0-9]{1,2})?\z"
_WHOLE_NUMBER_PATTERN = r"\A[0-9]{1,9}\z"


def strip_currency(text: Column | str) -> Column:
    """Remove all dollar signs and commas."""
    return F.replace(F.replace(text, F.lit("$")), F.lit(","))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def parse_amount(text: Column | str) -> Column:
    """Parse a currency string such as ``-$1,200.5`` as a decimal. Invalid input returns null."""
    return F.regexp_extract(F.trim(strip_currency(text)), _AMOUNT_PATTERN, 0).try_cast(
        AMOUNT_TYPE
    )


def parse_whole_number(text: Column | str) -> Column:
    """Parse one to nine ASCII digits, optionally space-padded, as an int. Invalid input returns null."""
    return F.regexp_extract(F.trim(text), _WHOLE_NUMBER_PATTERN, 0).try_cast("int")


def normalize_name(text: Column | str) -> Column:
    """Lowercase and trim the text and collapse repeated spaces. Accents are preserved."""
    return F.lower(F.regexp_replace(F.trim(text), " {2,}", " "))


def strip_accents(text: Column | str) -> Column:
    """Remove accents, handling both precomposed characters and combining marks."""
    accented, unaccented = _build_accent_table()
    stripped = F.regexp_replace(F.translate(text, accented, unaccented), r"\p{Mn}", "")
    # Fast path: most text is ASCII (one byte per character) and needs no lookups.
    return F.coalesce(F.when(F.octet_length(text) > F.length(text), stripped), text)


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the Basic Multilingual Plane letters that decompose into a base plus marks, and their bases."""
    base_by_letter = {}
    for letter in filter(str.isalpha, map(chr, range(0x10000))):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and all(unicodedata.category(mark) == "Mn" for mark in marks):
            base_by_letter[letter] = base
    return "".join(base_by_letter), "".join(base_by_letter.values())
