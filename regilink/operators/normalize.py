"""Normalize bronze tables to the silver schema. Nothing is trimmed, parsed or deduplicated."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from regilink.functions.text import expand_street, trade_name, upper_text

# The three source registries: business establishments, associations and addresses.
SIRENE, RNA, BAN = "sirene", "rna", "ban"

# Intended primary key of each bronze table. Uniqueness is not guaranteed.
ID_COLUMN = {SIRENE: "siret", RNA: "id", BAN: "id"}

# Bronze columns that must be non-null for a row to be loaded into silver.
REQUIRED_COLUMNS = {
    SIRENE: ("siret",),
    RNA: ("id", "adrs_codepostal"),
    BAN: ("code_postal", "nom_commune"),
}

# Silver establishment columns other than the SIRET.
ESTABLISHMENT_STATE = ("siren", "status", "enseigne", "code_postal", "commune")


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns. Empty strings are allowed."""
    return df.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def establishment_state() -> dict[str, Column]:
    """Return the silver column expressions for a bronze establishment or a change feed row."""
    return {
        "siren": col("siren"),
        "status": col("etatadministratifetablissement"),
        "enseigne": trade_name(
            col("enseigne1etablissement"), col("denominationusuelleetablissement")
        ),
        "code_postal": col("codepostaletablissement"),
        "commune": upper_text(col("libellecommuneetablissement")),
    }


def normalize_establishments(sirene: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Normalize establishments that have a SIRET. Columns in ``keep`` come first."""
    state_columns = (
        column.alias(name) for name, column in establishment_state().items()
    )
    return require_columns(sirene, REQUIRED_COLUMNS[SIRENE]).select(
        *keep, "siret", *state_columns
    )


def normalize_associations(rna: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Normalize associations that have an ID and a postal code. Columns in ``keep`` come first."""
    return require_columns(rna, REQUIRED_COLUMNS[RNA]).select(
        *keep,
        col("id").alias("id_rna"),
        upper_text(col("titre")).alias("nom_association"),
        col("adrs_codepostal").alias("code_postal"),
        upper_text(col("adrs_libcommune")).alias("commune"),
    )


def normalize_addresses(ban: DataFrame) -> DataFrame:
    """Normalize addresses that have a postal code and a commune. Coordinates remain strings."""
    return require_columns(ban, REQUIRED_COLUMNS[BAN]).select(
        "numero",
        expand_street(col("nom_voie")).alias("nom_voie_normalise"),
        "code_postal",
        upper_text(col("nom_commune")).alias("commune"),
        col("lon").alias("longitude"),
        col("lat").alias("latitude"),
    )
