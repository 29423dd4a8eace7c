"""Pipeline that converts raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from regilink.llm import stages

STAGES = [
    ("quality", stages.keep_good_documents),
    ("line_dedup", stages.strip_boilerplate),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.remove_benchmark_passages),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    return stages.run_stages(spark, sf_dir, STAGES)
