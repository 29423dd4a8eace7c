"""Text normalization for names, streets and search tokens.

Matching and search normalize text differently on purpose. Matching upper-cases and removes
stopwords but keeps accents and punctuation; search folds case and accents and keeps every word.
"""

import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    btrim,
    coalesce,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    substring,
    translate,
    when,
)

# Legal forms and French function words that do not help identify an organization.
STOPWORDS = (
    "ASSOCIATION",
    "AMICALE",
    "CLUB",
    "SYNDICAT",
    "FEDERATION",
    "DE",
    "DU",
    "DES",
    "LA",
    "LE",
    "LES",
    "ET",
    "POUR",
    "EN",
)

# Street abbreviations and their expansions, in the order in which they are applied.
STREET_ABBREVIATIONS = (("AV ", "AVENUE "), ("ST ", "SAINT "), ("BD ", "BOULEVARD "))

# A search token: a run of letters, numbers and private-use characters.
TOKEN = r"[\p{L}\p{N}\p{Co}]+"

# SPACES holds all Unicode space separators; WHITE_SPACE adds tabs and line breaks.
SPACES = "".join(c for c in map(chr, range(0x3001)) if unicodedata.category(c) == "Zs")
WHITE_SPACE = SPACES + "\t\n\v\f\r\x85\u2028\u2029"

_LAST_CASED_CODE_POINT = 0x1E943
_LAST_ACCENTED_LATIN_CODE_POINT = 0x1EFF


@cache
def _build_uppercase_mapping() -> tuple[str, str]:
    """Build the ``translate`` mapping for letters with a single-character uppercase form."""
    mapping = {}
    for letter in map(chr, range(_LAST_CASED_CODE_POINT + 1)):
        uppercase = letter.upper() if len(letter.upper()) == 1 else letter.title()
        if len(uppercase) == 1 and uppercase != letter:
            mapping[letter] = uppercase
    return "".join(mapping), "".join(mapping.values())


@cache
def _build_unaccent_mapping() -> tuple[str, str]:
    """Map decomposable lowercase Latin letters to their base letter, and final sigma to sigma."""
    mapping = {"ς": "σ"}
    for letter in map(chr, range(_LAST_ACCENTED_LATIN_CODE_POINT + 1)):
        base = unicodedata.normalize("NFD", letter)[0]
        if base != letter and unicodedata.name(letter).startswith("LATIN SMALL"):
            mapping[letter] = base
    return "".join(mapping), "".join(mapping.values())


def upper_text(text: Column) -> Column:
    """Upper-case a string, preserving accents and length: ``ß`` becomes ``ẞ``.

    ``upper`` expands ligatures, so the few strings that it lengthens fall back to ``translate``.
    """
    text = replace(text, lit("ß"), lit("ẞ"))
    upper = F.upper(text)
    length_changed = length(upper) != length(text)
    return when(length_changed, translate(text, *_build_uppercase_mapping())).otherwise(
        upper
    )


def expand_street(
    street: Column, abbreviations: Iterable[tuple[str, str]] = STREET_ABBREVIATIONS
) -> Column:
    """Upper-case a street name and expand abbreviations, even at the end of a longer word."""
    street = upper_text(street)
    for abbreviation, expansion in abbreviations:
        street = replace(street, lit(abbreviation), lit(expansion))
    return street


def trade_name(shop_sign: Column, usual_name: Column) -> Column:
    """Return the shop sign, falling back to the usual name if null. Empty strings are kept."""
    return coalesce(shop_sign, usual_name)


def departement(postal_code: Column) -> Column:
    """Return the first two characters of a postal code, so overseas departments share ``97``."""
    return substring(postal_code, 1, 2)


def strip_stopwords(name: Column, stopwords: Iterable[str] = STOPWORDS) -> Column:
    """Upper-case a name and remove whole-word stopwords, keeping the surrounding spaces.

    Word characters are only ASCII letters, digits and underscores, so ``PÔLE`` loses its ``LE``.
    """
    stopword_pattern = "|".join(rf"\Q{word}\E" for word in stopwords)
    return regexp_replace(upper_text(name), rf"(?<!\w)(?:{stopword_pattern})(?!\w)", "")


def trim_name(name: Column) -> Column:
    """Trim Unicode spaces, including non-breaking ones, but not tabs or line breaks."""
    return btrim(name, lit(SPACES))


def clean_name(name: Column, stopwords: Iterable[str] = STOPWORDS) -> Column:
    """Normalize a name for matching: upper-case, remove stopwords and trim."""
    return trim_name(strip_stopwords(name, stopwords))


def fold_case_and_accents(text: Column) -> Column:
    """Lower-case a string and remove Latin accents, composed or decomposed."""
    lower = F.lower(text)
    unaccented = regexp_replace(
        translate(lower, *_build_unaccent_mapping()), r"\p{M}", ""
    )
    return when(octet_length(text) == length(text), lower).otherwise(unaccented)


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression as an array."""
    return regexp_extract_all(text, lit(pattern), 0)


def tokens(text: Column) -> Column:
    """Split text into search tokens, preserving order. Null input returns an empty array."""
    return find_all(coalesce(fold_case_and_accents(text), lit("")), TOKEN)


def distinct_non_stopwords(
    words: Column, stopwords: Iterable[str] = STOPWORDS
) -> Column:
    """Deduplicate a token array, remove stopwords and sort by code point."""
    return sort_array(array_except(words, lit([word.lower() for word in stopwords])))


def significant_tokens(name: Column, stopwords: Iterable[str] = STOPWORDS) -> Column:
    """Return a name's distinct non-stopword tokens, ignoring accents, punctuation and order."""
    return distinct_non_stopwords(tokens(name), stopwords)


def trigrams(text: Column) -> Column:
    """Return distinct character trigrams. A one- or two-character string is its only trigram."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(.{3}|\A.+))."), 1))


def occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in a string."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)
