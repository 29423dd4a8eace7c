"""Identifier and coordinate validation. Digits must be ASCII, and input is not trimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, substring, when

# Regular expressions for the registries' identifiers, statuses and decimal numbers.
SIRET = "[0-9]{14}"
SIREN_PATTERN = "[0-9]{9}"
RNA_ID_PATTERN = "W[0-9A-Z]{9}"
POSTAL_CODE_PATTERN = "[0-9]{5}"
STATUS_PATTERN = "[AF]"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

ACTIVE_STATUS = "A"
MAX_LATITUDE = 90
MAX_LONGITUDE = 180


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Null returns null; a trailing line break does not match."""
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_siren(siret: Column) -> Column:
    """Extract the SIREN (legal unit ID), which is the first nine characters of a SIRET."""
    return substring(siret, 1, 9)


def parse_coordinate(text: Column, limit: int) -> Column:
    """Parse a plain decimal string, returning null if malformed or outside ``[-limit, limit]``."""
    value = text.try_cast("double")
    return when(matches_pattern(text, DECIMAL_PATTERN) & (F.abs(value) <= limit), value)


def is_valid_point(latitude: Column, longitude: Column) -> Column:
    """Check that both strings are in-range coordinates, excluding the placeholder (0, 0)."""
    abs_sum = F.abs(parse_coordinate(latitude, MAX_LATITUDE)) + F.abs(
        parse_coordinate(longitude, MAX_LONGITUDE)
    )
    return coalesce(abs_sum > 0, lit(False))
