"""Queries that train a model on the registries, save it, and score with the saved model."""

import logging

from pyspark.sql import DataFrame, SparkSession

from regilink.dataset import Dataset
from regilink.learning import records
from regilink.linkage.links import LINK_KEY

log = logging.getLogger(__name__)


def learned_association_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the existing links to find associations that the rules missed."""
    dataset = Dataset(spark, data_dir)
    model_path = dataset.lake.new_model_path("association_flag")
    return records.predict_association_flags(
        dataset["sirene"], dataset.first_links, model_path
    )


def learned_association_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on titles and stated purposes to impute missing theme codes."""
    dataset = Dataset(spark, data_dir)
    return records.association_themes(
        dataset["rna"], dataset.lake.new_model_path("association_themes")
    )
