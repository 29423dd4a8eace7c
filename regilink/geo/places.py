"""Validation and geocoding of establishment addresses against the address registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from regilink.functions.formats import is_valid_point
from regilink.functions.sphere import great_circle_metres, position, squared_chord
from regilink.functions.text import expand_street, tokens
from regilink.linkage.keys import DEFAULT_RULES
from regilink.linkage.names import select_best_match, similar_names
from regilink.operators.joins import anti_join, skew_safe_join
from regilink.operators.medians import group_medians
from regilink.operators.normalize import require_columns
from regilink.sources.scratch import materialize

COORDINATE_COLUMNS = ["latitude", "longitude"]

# An address further than this from the centre of its postal code is an outlier.
OUTLIER_METRES = 20_000

# Geocoding precision levels and their join keys, most precise first.
GEOCODE_LEVELS = {
    "number": ("code_postal", "street", "numero"),
    "street": ("code_postal", "street"),
    "postal_code": ("code_postal",),
}


def normalize_establishment_addresses(sirene_df: DataFrame) -> DataFrame:
    """Normalize bronze establishments' postal code, street and number to match silver addresses."""
    street_name = col("libellevoieetablissement")
    street = when(
        street_name.isNotNull(), concat_ws(" ", "typevoieetablissement", street_name)
    )
    return require_columns(sirene_df, ["siret"]).select(
        "siret",
        col("codepostaletablissement").alias("code_postal"),
        expand_street(street).alias("street"),
        col("numerovoieetablissement").alias("numero"),
    )


def filter_valid_addresses(addresses_df: DataFrame) -> DataFrame:
    """Keep silver addresses with valid coordinates and cast the coordinates to double."""
    return addresses_df.filter(is_valid_point(*map(col, COORDINATE_COLUMNS))).select(
        "code_postal",
        col("nom_voie_normalise").alias("street"),
        "numero",
        *(col(axis).try_cast("double").alias(axis) for axis in COORDINATE_COLUMNS),
    )


def compute_postal_centres(
    addresses_df: DataFrame, outlier_metres: float = OUTLIER_METRES
) -> DataFrame:
    """Compute each postal code's median point and its total, usable and outlier address counts."""
    points_df = filter_valid_addresses(addresses_df)
    centres_df = materialize(
        group_medians(points_df, "code_postal", COORDINATE_COLUMNS), "centres"
    )
    centre_cols = [f"centre_{axis}" for axis in COORDINATE_COLUMNS]
    chord_squared = squared_chord(
        position(*map(col, COORDINATE_COLUMNS)), position(*map(col, centre_cols))
    )
    outliers_df = (
        skew_safe_join(
            points_df,
            centres_df.toDF("code_postal", "rows", *centre_cols),
            "code_postal",
        )
        .filter(great_circle_metres(chord_squared) > outlier_metres)
        .select("code_postal", lit(True).alias("is_outlier"))
    )
    return (
        addresses_df.select("code_postal", lit(False).alias("is_outlier"))
        .union(outliers_df)
        .groupBy("code_postal")
        .agg(
            count_if(~col("is_outlier")).alias("addresses"),
            count_if("is_outlier").alias("outliers"),
        )
        .join(centres_df, "code_postal", "left")
        .select(
            "code_postal",
            "addresses",
            zeroifnull("rows").alias("usable"),
            *COORDINATE_COLUMNS,
            "outliers",
        )
    )


def _location_key(level: str) -> Column:
    """Build the grouping key for a precision level, with empty strings for finer-grained fields."""
    fields = (
        (col(name) if name in GEOCODE_LEVELS[level] else lit("")).alias(name)
        for name in GEOCODE_LEVELS["number"]
    )
    return struct(lit(level).alias("level"), *fields)


def geocode(
    establishments_df: DataFrame,
    addresses_df: DataFrame,
    levels: tuple[str, ...] = tuple(GEOCODE_LEVELS),
) -> DataFrame:
    """Geocode :func:`normalize_establishment_addresses` rows at the best matching ``level``.

    Coordinates are the median of the matching addresses. Unmatched rows get the level ``none``.
    """
    location_key = explode(array(*map(_location_key, levels))).alias("place")
    medians_df = group_medians(
        filter_valid_addresses(addresses_df).select(location_key, *COORDINATE_COLUMNS),
        "place",
        COORDINATE_COLUMNS,
    )
    medians_df = medians_df.select(
        "place.*", col("rows").alias("addresses"), *COORDINATE_COLUMNS
    )
    medians_df = materialize(medians_df, "places")
    geocoded_df = establishments_df
    for level in levels:
        level_match = struct("level", "addresses", *COORDINATE_COLUMNS).alias(
            f"at_{level}"
        )
        lookup_df = medians_df.filter(col("level") == level).select(
            *GEOCODE_LEVELS[level], level_match
        )
        geocoded_df = geocoded_df.join(lookup_df, list(GEOCODE_LEVELS[level]), "left")
    best_match = coalesce(*(f"at_{level}" for level in levels))
    return geocoded_df.select(
        "siret",
        "street",
        coalesce(best_match["level"], lit("none")).alias("level"),
        zeroifnull(best_match["addresses"]).alias("addresses"),
        *(best_match[axis].alias(axis) for axis in COORDINATE_COLUMNS),
    )


def match_streets(
    establishments_df: DataFrame,
    addresses_df: DataFrame,
    threshold: float = DEFAULT_RULES.threshold,
) -> DataFrame:
    """Match streets missing from the address registry to the most similar in their postal code."""
    join_keys = ["code_postal", "street"]
    reference_df = addresses_df.select(
        "code_postal", col("nom_voie_normalise").alias("street")
    )
    reference_df = materialize(
        require_columns(reference_df, join_keys).distinct(), "known-streets"
    )
    establishment_count = count("*").alias("establishments")
    counts_df = (
        require_columns(establishments_df, join_keys)
        .groupBy(*join_keys)
        .agg(establishment_count)
    )
    unmatched_df = materialize(
        anti_join(counts_df, reference_df, join_keys), "unknown-streets"
    )
    candidates_df = similar_names(
        unmatched_df.withColumnRenamed("street", "left_name"),
        reference_df.withColumnRenamed("street", "right_name"),
        threshold,
    )
    best_matches_df = select_best_match(
        candidates_df, ["code_postal", "left_name"], "right_name"
    )
    return unmatched_df.join(
        best_matches_df.toDF(*join_keys, "matched_street", "score"), join_keys, "left"
    )


def find_commune_mismatches(
    establishments_df: DataFrame, addresses_df: DataFrame
) -> DataFrame:
    """Find establishment (postal code, commune) pairs that are missing from the address registry.

    Communes are compared by their tokens, so case, accents and hyphens are ignored.
    """
    key_cols = ["code_postal", "commune"]

    def count_by_commune(df: DataFrame) -> DataFrame:
        normalized_commune = array_join(tokens(col("commune")), " ")
        counts_df = require_columns(df, key_cols).groupBy(*key_cols).count()
        return materialize(
            counts_df.withColumn("words", normalized_commune), "communes"
        )

    reference_df = count_by_commune(addresses_df)
    most_frequent_df = reference_df.groupBy("code_postal").agg(
        F.min(struct(-col("count"), "commune"))["commune"].alias("usual_commune")
    )
    unmatched_df = count_by_commune(establishments_df).join(
        reference_df, ["code_postal", "words"], "left_anti"
    )
    mismatch_reason = when(col("usual_commune").isNull(), "unknown_code").otherwise(
        "unknown_commune"
    )
    return skew_safe_join(unmatched_df, most_frequent_df, "code_postal", "left").select(
        *key_cols,
        mismatch_reason.alias("problem"),
        col("count").alias("establishments"),
        "usual_commune",
    )
