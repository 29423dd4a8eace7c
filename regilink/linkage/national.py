"""Nationwide name matching with MinHash LSH, for records that relocated or have no postal code."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, size

from regilink.functions.similarity import jaccard, minhash_bands
from regilink.functions.text import clean_name, trigrams
from regilink.linkage.keys import (
    DEFAULT_RULES,
    MatchRules,
    filter_by_name_length,
    sides,
)
from regilink.operators.joins import task_count, tiled_join
from regilink.operators.normalize import RNA, SIRENE
from regilink.sources.scratch import materialize

# A pair collides in at least one band with probability 99.7% at Jaccard similarity 0.8, 2% at 0.4.
BANDS = 32
ROWS_PER_BAND = 8


def find_national_name_pairs(
    establishment_names: DataFrame,
    association_names: DataFrame,
    min_jaccard: float = 0.8,
    num_bands: int = BANDS,
    rows_per_band: int = ROWS_PER_BAND,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Return pairs of different cleaned names with trigram Jaccard similarity >= ``min_jaccard``.

    Each input has one column of raw names. With no geographic blocking key, candidates are names
    that share a MinHash band. Each is verified exactly, so there are rare false negatives but no
    false positives. A lower ``min_jaccard`` needs fewer ``rows_per_band`` for the same recall.
    """
    raw_names = establishment_names.select(lit(SIRENE), "*").union(
        association_names.select(lit(RNA), "*")
    )
    cleaned_names = raw_names.toDF("source", "name").select(
        "source", clean_name(col("name"), rules.stopwords).alias("name_clean")
    )
    hashed_names = materialize(
        filter_by_name_length(cleaned_names, rules.fuzzy_min_length)
        .distinct()
        .repartition(task_count(raw_names.sparkSession), "name_clean")
        .withColumn("trigrams", trigrams(col("name_clean")))
        .withColumn("size", size("trigrams"))
        .withColumn("bands", minhash_bands(col("trigrams"), num_bands, rows_per_band))
        .drop("trigrams"),
        "name-bands",
    )

    def explode_bands(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            explode("bands").alias("band"),
            col("name_clean").alias(f"{prefix}_name"),
            col("size").alias(f"{prefix}_size"),
        )

    size_columns = ("establishment_size", "association_size")
    name_columns = ("establishment_name", "association_name")
    establishments, associations = sides(hashed_names)
    candidates = tiled_join(
        explode_bands(establishments, "establishment"),
        explode_bands(associations, "association"),
        ["band"],
        (least(*size_columns) / greatest(*size_columns) >= min_jaccard)
        & (col(name_columns[0]) != col(name_columns[1])),
    )
    return (
        materialize(candidates.select(*name_columns).distinct(), "name-pairs")
        .withColumn(
            "jaccard", jaccard(*(trigrams(col(column)) for column in name_columns))
        )
        .filter(col("jaccard") >= min_jaccard)
    )
