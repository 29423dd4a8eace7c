"""Matching rules and the normalized name and location keys that they compare."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from regilink.functions.text import STOPWORDS, clean_name, departement
from regilink.operators.normalize import RNA, SIRENE, require_columns
from regilink.sources.scratch import materialize

# Composite key that identifies a record in either registry.
RECORD_KEY = ["source", "record_id"]

# The ID and name columns of each silver table used in matching.
ID_AND_NAME_COLUMNS = {
    SIRENE: ("siret", "enseigne"),
    RNA: ("id_rna", "nom_association"),
}

# Changes spanning at least this many departments are matched against all associations.
_DEPARTEMENT_COUNT_THRESHOLD = 200


@dataclass(frozen=True)
class MatchRules:
    """Criteria for matching two records as the same organisation.

    Exact rule: the same department and the same cleaned name of at least ``exact_min_length``
    characters. Fuzzy rule: the same postal code and different cleaned names of at least
    ``fuzzy_min_length`` characters with a Jaro-Winkler similarity of at least ``threshold``. The
    minimum lengths prevent false positives on initials.
    """

    stopwords: tuple[str, ...] = STOPWORDS
    exact_min_length: int = 4
    fuzzy_min_length: int = 5
    threshold: float = 0.85


DEFAULT_RULES = MatchRules()


def select_named_records(silver_df: DataFrame, source: str) -> DataFrame:
    """Select (source, record_id, code_postal, name) from rows with a name and a postal code."""
    id_column, name_column = ID_AND_NAME_COLUMNS[source]
    return require_columns(silver_df, [name_column, "code_postal"]).select(
        lit(source).alias("source"),
        col(id_column).alias("record_id"),
        "code_postal",
        col(name_column).alias("name"),
    )


def union_registries(establishments: DataFrame, associations: DataFrame) -> DataFrame:
    """Union the named records of both silver tables."""
    return select_named_records(establishments, SIRENE).unionByName(
        select_named_records(associations, RNA)
    )


def match_keys(records: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Add ``departement`` and ``name_clean`` to named records, without deduplicating."""
    return records.select(
        "source",
        "record_id",
        "code_postal",
        departement(col("code_postal")).alias("departement"),
        "name",
        clean_name(col("name"), rules.stopwords).alias("name_clean"),
    )


def materialize_match_keys(
    records: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Materialize deduplicated match keys for reuse across downstream joins."""
    return materialize(match_keys(records.distinct(), rules), "match-keys")


def build_incremental_keys(
    establishments: DataFrame,
    association_keys: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Union the keys of a small batch of silver establishments with candidate association keys.

    Associations in other departments are filtered out at scan time, unless the batch spans too
    many departments.
    """
    keys = materialize_match_keys(select_named_records(establishments, SIRENE), rules)
    affected_departements = [
        row[0]
        for row in keys.select("departement")
        .distinct()
        .take(_DEPARTEMENT_COUNT_THRESHOLD)
    ]
    if len(affected_departements) < _DEPARTEMENT_COUNT_THRESHOLD:
        association_keys = association_keys.filter(
            col("departement").isin(affected_departements)
        )
    return keys.unionByName(association_keys)


def filter_by_name_length(keys: DataFrame, min_length: int) -> DataFrame:
    """Keep keys whose cleaned name has at least ``min_length`` characters, including spaces."""
    return keys.filter(length("name_clean") >= min_length)


def sides(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame by ``source`` into (establishments, associations)."""
    return keys.filter(col("source") == SIRENE), keys.filter(col("source") == RNA)
