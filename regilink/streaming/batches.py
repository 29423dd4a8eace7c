"""Shared streaming helpers: sources, exactly-once sinks and query execution.

Each job returns a ``DataStreamWriter``; the caller adds a checkpoint location and a trigger. No job
sets a watermark, because late data must never be dropped. State therefore grows with the number of
distinct keys, so use the RocksDB state store on a cluster. Callers that can bound lateness may pass
a watermarked stream, and :func:`deduplicate_stream` then evicts expired IDs from its state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from regilink.sources.files import parquet_scan, parquet_sink
from regilink.sources.filesystem import literal_pattern
from regilink.sources.scratch import scratch_folder, scratch_scope
from regilink.sources.tables import Table


def parquet_stream(
    spark: SparkSession,
    directory: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files arriving under ``directory``, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(literal_pattern(directory))


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on ``id_column``, using its watermark, if any, to bound the state."""
    if any("spark.watermarkDelayMs" in field.metadata for field in stream.schema):
        return stream.dropDuplicatesWithinWatermark([id_column])
    return stream.dropDuplicates([id_column])


def foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Call ``handler(df, tag)`` for each micro-batch of a stream.

    The tag is an idempotency key: it is unchanged when Spark replays a batch after a restart, and
    tables skip a write that repeats their latest tag, giving exactly-once semantics. Each batch is
    materialized and read back in the caller's session. It can then be reused without re-running the
    stateful operators, and with adaptive query execution, which stateful streams disable.
    ``prepare`` is applied before materialization, while the rows are still in read order.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId").replace(
            "-", ""
        )
        with scratch_scope(spark):
            path = f"{scratch_folder(spark, 'batch')}/rows"
            schema = parquet_sink(prepare(batch_df), path).schema
            handler(parquet_scan(spark, path, schema=schema), f"{query_id}_{batch_id}")

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def merge_into(aggregate: DataFrame, table: Table) -> DataStreamWriter:
    """Upsert the changed rows of a streaming aggregate into a table with the same key."""
    return foreach_batch(aggregate, lambda df, tag: table.merge(df, tag=tag), "update")


def run_available(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()
