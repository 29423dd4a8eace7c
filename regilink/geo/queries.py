"""Queries that compare establishments with the address registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from regilink.dataset import Dataset
from regilink.geo import places, proximity


def commune_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find establishment (postal code, commune) pairs missing from the address registry."""
    dataset = Dataset(spark, folder)
    return places.find_commune_mismatches(dataset.establishments, dataset.addresses)


def postal_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each postal code's median point and count its outlier addresses."""
    return places.compute_postal_centres(Dataset(spark, folder).addresses)


def geocode_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode each establishment by house number, falling back to street, then postal code."""
    dataset = Dataset(spark, folder)
    return places.geocode(
        places.normalize_establishment_addresses(dataset["sirene"]), dataset.addresses
    )


def match_streets(spark: SparkSession, folder: str) -> DataFrame:
    """Match misspelt streets to the most similar known street in the same postal code."""
    dataset = Dataset(spark, folder)
    return places.match_streets(
        places.normalize_establishment_addresses(dataset["sirene"]), dataset.addresses
    )


def nearby_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Count association establishments within 500 metres of each siret geocoded by house number."""
    dataset = Dataset(spark, folder)
    establishments_df = places.normalize_establishment_addresses(dataset["sirene"])
    geocoded_df = places.geocode(
        establishments_df, dataset.addresses, ("number",)
    ).filter(col("level") == "number")
    return proximity.count_nearby_associations(geocoded_df, dataset.first_links)
