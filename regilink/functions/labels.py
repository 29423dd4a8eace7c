"""Flags and French display labels for golden records."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, when

from regilink.functions.formats import ACTIVE_STATUS, DECIMAL_PATTERN, matches_pattern
from regilink.functions.text import null_if_empty


def is_address_validated(latitude: Column) -> Column:
    """Return whether the address registry provided a latitude for the record's postal code."""
    return latitude.isNotNull()


def association_flag(id_rna: Column) -> Column:
    """Return whether the record is linked to an association."""
    return id_rna.isNotNull()


def entity_type_label(is_association: Column) -> Column:
    """Return ``Association`` for associations and ``Entreprise`` otherwise."""
    return when(is_association, "Association").otherwise("Entreprise")


def status_label(status: Column) -> Column:
    """Return the French status label, treating any non-active or null status as closed."""
    return when(status == ACTIVE_STATUS, "En activité").otherwise("Cessée")


def rna_label(id_rna: Column) -> Column:
    """Return the association ID, or ``Non applicable`` if it is null or empty."""
    return coalesce(null_if_empty(id_rna), lit("Non applicable"))


def coordinate_label(text: Column) -> Column:
    """Format a plain decimal string to four decimal places, or return ``N/A`` if invalid."""
    overflow_fallback = format_string("%.4f", text.try_cast("double"))
    label = coalesce(text.try_cast("decimal(38,4)").cast("string"), overflow_fallback)
    return when(matches_pattern(text, DECIMAL_PATTERN), label).otherwise("N/A")
