"""Inverted search index, stored as three tables: documents, postings and vocabulary."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    concat,
    count_if,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    xxhash64,
)

from regilink.functions.labels import association_flag
from regilink.functions.text import tokens
from regilink.operators.normalize import require_columns
from regilink.sources.scratch import materialize

# Indexed document fields, and fields that are stored but not indexed.
FIELDS = ("name", "postal_code")
STORED_FIELDS = ("siret", "city", "is_association")

# The posting columns that identify a token and its position.
OCCURRENCE = ["token", "siret", "field", "pos"]


def search_documents(records: DataFrame) -> DataFrame:
    """Build one document per gold record that has a name. Duplicates are preserved."""
    return require_columns(records, ["name"]).select(
        "siret",
        "name",
        col("code_postal").alias("postal_code"),
        "city",
        association_flag(col("rna")).alias("is_association"),
    )


def unflagged_documents(establishments: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the searchable document fields from silver rows, for jobs that need no links."""
    return require_columns(establishments, ["enseigne"]).select(
        *extra_cols,
        "siret",
        col("enseigne").alias("name"),
        col("code_postal").alias("postal_code"),
    )


def field_tokens(field: str) -> Column:
    """Return the token column for one field of a tokenized document."""
    return col(f"{field}_tokens")


def all_tokens() -> Column:
    """Concatenate the tokens of both fields of a tokenized document."""
    return concat(*map(field_tokens, FIELDS))


def tokenised(documents: DataFrame) -> DataFrame:
    """Add each field's tokens and their hash, ``text_id``, the join key from postings to documents.

    The hash is stable across task retries and incremental updates, and is shared by documents with
    identical tokens, such as chain stores. Collisions are harmless because every hit is verified
    against the document's own tokens.
    """
    return documents.withColumns(
        {f"{field}_tokens": tokens(col(field)) for field in FIELDS}
    ).withColumn("text_id", xxhash64(*map(field_tokens, FIELDS)))


def postings(documents: DataFrame) -> DataFrame:
    """Return one row per token occurrence: token, siret, field, pos, plus filter and join keys."""
    fields = map_from_arrays(lit(list(FIELDS)), array(*map(field_tokens, FIELDS)))
    return (
        documents.select("*", explode(fields).alias("field", "tokens"))
        .select("*", posexplode("tokens").alias("pos", "token"))
        .select(*OCCURRENCE, "postal_code", "text_id")
    )


def vocabulary(documents: DataFrame) -> DataFrame:
    """Count documents per token, overall (``documents``) and per field (``<field>_documents``)."""
    name_tokens, postal_code_tokens = map(field_tokens, FIELDS)
    token_sets = {
        "documents": array_union(name_tokens, postal_code_tokens),
        "name_documents": array_distinct(name_tokens),
        "postal_code_documents": array_distinct(postal_code_tokens),
    }
    return (
        documents.select(posexplode(array(*token_sets.values())).alias("set", "tokens"))
        .select("set", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            *(
                count_if(col("set") == i).alias(name)
                for i, name in enumerate(token_sets)
            )
        )
    )


class SearchIndex(NamedTuple):
    """The tables produced by :func:`tokenised`, :func:`postings` and :func:`vocabulary`."""

    documents: DataFrame
    postings: DataFrame
    vocabulary: DataFrame


def build_search_index(documents: DataFrame) -> SearchIndex:
    """Build a temporary index for this application. The refresh's views stage persists one."""
    tokenized_df = materialize(tokenised(documents), "documents")
    return SearchIndex(tokenized_df, postings(tokenized_df), vocabulary(tokenized_df))
