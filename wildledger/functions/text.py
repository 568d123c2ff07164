"""Parse numbers, id lists, dates and names from free text. Malformed input returns null instead of raising."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts tabs and line breaks around the digits.
_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"

# Use the last space-prefixed dd/mm/ in the note, even if no year follows it. Otherwise, look for a leading date.
_DECISION_PREFIX_PATTERN = r"(?s)\A(?>.+ (?=[0-9]{2}/[0-9]{2}/)| *)"
_DAY_OR_MONTH = "[0-9]{1,2}"
_YEAR = "(?!0000)[0-9]{4}"
_DECISION_DATE_PATTERN = (
    f"{_DECISION_PREFIX_PATTERN}({_DAY_OR_MONTH}/{_DAY_OR_MONTH}/{_YEAR})"
)

# No code point at or above this one decomposes or lower-cases to a letter in a-z.
_END_OF_LATIN_VARIANTS = 0x2200


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from an optional sign and ASCII digits, allowing surrounding spaces."""
    return F.when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast("bigint"))


def parse_id_list(text: Column, delimiter: str = "&") -> Column:
    """Parse a delimited list of integers, preserving order and duplicates. Return null if any token is invalid."""
    separator = re.escape(delimiter)
    ids = F.split(text, separator).try_cast("array<bigint>")
    # The possessive quantifier stops the regex engine from recursing, regardless of list length.
    well_formed = text.rlike(
        rf"\A{_INTEGER_PATTERN}(?:{separator}{_INTEGER_PATTERN})*+\z"
    )
    # A token that overflows 64 bits casts to null, and nulls sort first.
    return F.when(well_formed & F.sort_array(ids)[0].isNotNull(), ids)


def is_malformed_id_list(text: Column, delimiter: str = "&") -> Column:
    """Check whether an id list is malformed. Null and empty strings count as valid empty lists."""
    return text.isNotNull() & (text != "") & parse_id_list(text, delimiter).isNull()


def extract_decision_date_text(note: Column) -> Column:
    """Extract the decision date from a validator's note, or return an empty string if there is none."""
    return F.regexp_extract(note, _DECISION_DATE_PATTERN, 1)


def rewrite_decision_date(note: Column, template: str) -> Column:
    """Replace a dated note with ``template``, leaving other notes unchanged.

    In the template, ``$1``, ``$2`` and ``$3`` are the day, month and year.
    """
    return F.regexp_replace(
        note,
        rf"{_DECISION_PREFIX_PATTERN}({_DAY_OR_MONTH})/({_DAY_OR_MONTH})/({_YEAR}).*\z",
        template,
    )


def parse_decision_date(note: Column) -> Column:
    """Parse the decision date from a note. Return null if it is missing or invalid."""
    # A failed parse throws an expensive internal exception, so skip notes that cannot contain a date.
    return F.when(
        note.contains("/"), F.try_to_date(extract_decision_date_text(note), "d/M/yyyy")
    )


def normalize_surname(surname: Column) -> Column:
    """Trim and upper-case a surname to match the target format."""
    return F.upper(F.trim(surname))


def display_name(surname: Column, given_name: Column) -> Column:
    """Join the surname and given name with a space, skipping missing values."""
    return F.trim(F.concat_ws(" ", surname, given_name))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


@cache
def _base_letters() -> dict[str, str]:
    """Map each accented or upper-case variant of a-z to its base letter."""
    characters = map(chr, range(_END_OF_LATIN_VARIANTS))
    folded = {
        c: re.sub("[^a-z]", "", unicodedata.normalize("NFD", c).lower())
        for c in characters
    }
    return {
        character: letter
        for character, letter in folded.items()
        if letter and letter != character
    }


def fold_to_ascii_letters(text: Column) -> Column:
    """Strip accents, convert to lower case and remove all characters outside a-z."""
    letters = _base_letters()
    return F.regexp_replace(
        F.translate(text, "".join(letters), "".join(letters.values())), "[^a-z]+", ""
    )
