"""Queries for the silver and gold tables, lookups, data quality checks and change history."""

from pyspark.sql import DataFrame, SparkSession

from regilink.dataset import Dataset
from regilink.linkage.twins import expand_siret_links, build_weighted_links
from regilink.operators import changes, gold, lookup, quality, sketches


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver addresses, with street abbreviations expanded."""
    dataset = Dataset(spark, data_dir)
    return dataset.lake["ban_silver"].replace(dataset.addresses)


def normalize_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver establishments, with one trade name each."""
    dataset = Dataset(spark, data_dir)
    return dataset.lake["sirene_silver"].replace(dataset.establishments)


def normalize_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver associations."""
    dataset = Dataset(spark, data_dir)
    return dataset.lake["rna_silver"].replace(dataset.associations)


def one_link_per_establishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the association ID used in the golden record for each linked establishment."""
    return gold.deduplicate_links_by_siret(Dataset(spark, data_dir).first_links)


def postal_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the coordinates used in the golden record for each postal code."""
    return gold.select_postal_coordinates(Dataset(spark, data_dir).addresses)


def golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish establishments enriched with their association ID and postal code coordinates."""
    return Dataset(spark, data_dir).golden


def postal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish establishment, association and business counts per postal code."""
    return Dataset(spark, data_dir).stats


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up golden record counts by postal code, department and country."""
    return gold.area_rollup(Dataset(spark, data_dir).golden)


def legal_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each legal unit's establishments, geographic spread and links."""
    dataset = Dataset(spark, data_dir)
    return gold.legal_units(
        dataset.establishments, expand_siret_links(build_weighted_links(dataset.keys))
    )


def entity_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directory listing labels for each golden record."""
    return gold.entity_cards(Dataset(spark, data_dir).golden)


def export_entity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the golden records as nested JSON documents and read them back."""
    dataset = Dataset(spark, data_dir)
    return dataset.lake.export(
        "entity_documents", gold.entity_documents(dataset.golden)
    )


def stats_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each postal code's statistics to the nested document that a lookup returns."""
    return lookup.stats_documents(Dataset(spark, data_dir).stats)


def validate_sirets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format of each requested SIRET without looking it up."""
    requests = Dataset(spark, data_dir)["siret_requests"]
    return lookup.validate_sirets(requests.select("request_id", "siret").distinct())


def lookup_sirets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested SIRETs in the published golden records."""
    dataset = Dataset(spark, data_dir)
    return lookup.lookup_sirets(dataset.golden_with_buckets, dataset["siret_requests"])


def lookup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested postal codes in the published statistics."""
    dataset = Dataset(spark, data_dir)
    return lookup.lookup_stats(dataset.stats, dataset["stats_requests"])


def error_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status code and message for each failed SIRET or statistics request."""
    dataset = Dataset(spark, data_dir)
    return lookup.error_answers(
        dataset.establishments, dataset["siret_requests"], dataset["stats_requests"]
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows excluded from silver and list them with their missing columns."""
    dataset = Dataset(spark, data_dir)
    rejected_df = quality.for_each_source(quality.rejected_rows, dataset.bronze)
    return dataset.lake["rejected_rows"].replace(rejected_df).drop("record")


def source_format_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, valid and invalid identifiers, postal codes, statuses and coordinates."""
    return quality.for_each_source(
        quality.format_checks, Dataset(spark, data_dir).bronze
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate IDs and the columns in which their rows conflict."""
    return quality.for_each_source(
        quality.repeated_keys, Dataset(spark, data_dir).bronze
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct legal unit and trade name counts per department and nationwide."""
    dataset = Dataset(spark, data_dir)
    summaries = sketches.departement_summaries(dataset.establishments)
    return sketches.distinct_count_estimates(
        dataset.lake["departement_summaries"].replace(summaries)
    )


def latest_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently processed version of each establishment."""
    return changes.get_latest_establishments(Dataset(spark, data_dir)["sirene"])


def establishment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each establishment version in the change feed with its validity period."""
    dataset = Dataset(spark, data_dir)
    history = changes.establishment_history(dataset["sirene_updates"])
    return dataset.lake["establishment_history"].replace(history)


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested SIRET in the change feed as of the request time."""
    dataset = Dataset(spark, data_dir)
    return changes.lookup_as_of(
        dataset["siret_requests"], dataset["sirene"], dataset["sirene_updates"]
    )
