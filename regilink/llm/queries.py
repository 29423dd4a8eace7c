"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    sha2,
    size,
)

from regilink.llm import (
    boilerplate,
    decontamination,
    multi_index,
    packing,
    quality,
    sharding,
    toxicity,
)
from regilink.llm.folds import in_fold
from regilink.llm.language_model import score_documents, train_language_model
from regilink.llm.near_duplicates import JaccardJoin
from regilink.llm.tokens import Encoder
from regilink.sources.files import parquet_scan

SHARDS = 256
END_OF_DOCUMENT = 0
NEIGHBOURS = 5
QUERY_STRIDE = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return parquet_scan(spark, f"{data_dir}/{name}.parquet")


def _is_label_held_out() -> Column:
    return in_fold(5, 0).alias("held_out")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier training labels, holding out one fifth for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_label_held_out())


def sequence_layout(documents: DataFrame) -> DataFrame:
    """Return each chunk's position in the packed sequences, with its ids replaced by a checksum."""
    chunks = packing.tokenize_and_chunk(documents, Encoder(), END_OF_DOCUMENT)
    return packing.place_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard by id, falling back to its text if the id is null."""
    shard_key = coalesce(col("doc_id").cast("string"), "text")
    documents = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(
        documents, shard_key, sharding.generate_shard_names(SHARDS)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labels and score all documents."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(documents, training_labels(spark, data_dir))
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", _is_label_held_out(), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's position."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark and which items it matches."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the clause grammar's lexicon and calibration to the labels, and score all documents."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(documents, training_labels(spark, data_dir))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        _is_label_held_out(),
        "score",
        "predicted",
        size("clauses").alias("n_clauses"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that occur across many sources from every document."""
    cleaned = boilerplate.remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of every 50th vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return multi_index.search(multi_index.build_index(embeddings), queries, NEIGHBOURS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language model on six of seven folds and score all documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    scored = score_documents(
        documents, train_language_model(documents.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()
