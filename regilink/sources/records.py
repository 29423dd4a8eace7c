"""Splittable multiline CSV parsing, so that even a single large file is read in parallel.

Spark's CSV reader can split a file only if no value contains a line break. To work around this, a
first pass indexes the few lines with an odd quote count. Such a line closes the open quoted value
if there is one; otherwise it opens one, unless the quote is a literal inside an unquoted field. A
second pass concatenates the lines of each multiline record, and Spark parses the fields. The result
is independent of file size and split boundaries.

Line DataFrames have the columns ``file_path``, ``chunk``, ``line_no`` and ``line_text``. A chunk is
a bounded range of consecutive lines. A file's lines are ordered by ``chunk``, then ``line_no``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    from_csv,
    lag,
    lead,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    reverse,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from regilink.functions.text import null_if_empty, occurrences
from regilink.sources.files import pin_file_splits
from regilink.sources.filesystem import literal_pattern
from regilink.sources.scratch import materialize

# Split on line feeds only, to preserve carriage returns inside values.
TEXT_OPTIONS = {"lineSep": "\n"}
TEXT_SCHEMA = "value string"

LINES_PER_CHUNK = 200_000

# Rejection reasons for malformed records.
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
UNCLOSED_QUOTE = "unclosed_quote"

_CHUNK = ["file_path", "chunk"]
_LINE = [*_CHUNK, "line_no"]
_HEADER = -1


def text_reader(spark: SparkSession) -> DataFrameReader:
    """Return a text reader that uses the same file splits in both passes."""
    pin_file_splits(spark)
    return spark.read.schema(TEXT_SCHEMA).options(**TEXT_OPTIONS)


def text_lines(text_df: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text source with its file URI and chunk."""
    return text_df.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("chunk"),
        col("value").alias("line_text"),
    )


def in_read_order(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of :func:`text_lines`. Order is stable across task retries."""
    return lines.withColumn("line_no", monotonically_increasing_id())


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files as numbered lines."""
    return in_read_order(
        text_lines(text_reader(spark).text(list(map(literal_pattern, paths))))
    )


def assign_chunks(
    numbered_lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Add a ``chunk`` column to lines that are already numbered within each file."""
    return numbered_lines.withColumn("chunk", floor(col("line_no") / lines_per_chunk))


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _strip_quoted_values(text: Column, separator: str) -> Column:
    """Remove well-formed quoted values from ``text``."""
    non_sep = rf"[^\x{{{ord(separator):x}}}]"
    return regexp_replace(
        _strip_carriage_return(text),
        rf'(?<!{non_sep})"(?:[^"]++|"")*+"(?!{non_sep})',
        "",
    )


def fields(record: Column, separator: str, num_fields: int) -> Column:
    """Parse a CSV record into a struct of ``c0``, ``c1``, etc.

    If the field count is not ``num_fields``, the corrupt-record column ``misfit`` holds the text.
    """
    schema = ", ".join(
        f"{name} string" for name in [*(f"c{i}" for i in range(num_fields)), "misfit"]
    )
    options = {
        "sep": separator,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "columnNameOfCorruptRecord": "misfit",
    }
    return from_csv(_strip_carriage_return(record), schema, options)


def chunk_outline(lines: DataFrame, separator: str) -> DataFrame:
    """First pass: materialize each chunk's line count, odd-quote lines and file header."""
    text = col("line_text")
    opens = concat(lit(separator), _strip_quoted_values(text, separator)).contains(
        f'{separator}"'
    )
    odd_quote_line = when(
        occurrences(text, '"') % 2 == 1, struct("line_no", opens.alias("opens"))
    )
    non_empty_line_no = when(~text.isin("", "\r"), col("line_no"))
    chunks = lines.groupBy(*_CHUNK).agg(
        count("*").alias("lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.min(non_empty_line_no).alias("header_line"),
        min_by(text, non_empty_line_no).alias("header"),
        sort_array(collect_list(odd_quote_line)).alias("odd"),
    )

    # An odd-quote line that cannot open a value resets the quote state to closed; each later
    # odd-quote line toggles it.
    file_window = Window.partitionBy("file_path")
    running_window = file_window.orderBy("chunk")
    odd_count = array_size("odd")
    reset_offset = array_position(reverse("odd.opens"), False)
    toggles = when(reset_offset > 0, reset_offset - 1).otherwise(odd_count)
    running_total = F.sum(toggles).over(running_window)
    since_reset = running_total - zeroifnull(
        F.max(when(reset_offset > 0, running_total - toggles)).over(running_window)
    )
    header = when(col("header").isNotNull(), struct("chunk", "header"))
    chunk_stats = chunks.withColumns(
        {"ends_open": since_reset % 2 == 1, "top": F.min(header).over(file_window)}
    )
    chunk_stats = chunk_stats.select(
        *_CHUNK,
        "lines",
        "first_line",
        "last_line",
        "odd",
        lag("ends_open", default=False).over(running_window).alias("starts_open"),
        (F.sum(odd_count).over(running_window) - odd_count).alias("odd_before"),
        F.sum(odd_count).over(file_window).alias("odd_in_file"),
        when(col("top.chunk") == col("chunk"), col("header_line")).alias("header_line"),
        regexp_replace("top.header", r"\A\x{FEFF}", "").alias("header"),
    )
    return materialize(chunk_stats, "chunks")


def _continuation_lines(chunk_stats: DataFrame) -> DataFrame:
    """Return the lines that are not standalone records: multiline fragments and headers.

    ``opened_by`` is the ordinal of the odd-quote line that starts the record, or ``_HEADER``. An
    unclosed value consumes only its first line, so subsequent lines are still parsed as records.
    """
    initial_state = struct(
        col("first_line").alias("line_no"), col("starts_open").alias("opens")
    )
    chunk_window = Window.partitionBy(*_CHUNK).orderBy("place")
    reset_pos = when(~col("line.opens"), col("place"))
    last_reset_pos = coalesce(F.max(reset_pos).over(chunk_window), lit(-1))
    opened_by = col("odd_before") + col("place")
    end_line = when(opened_by == col("odd_in_file"), col("line.line_no")).otherwise(
        coalesce(lead("line.line_no").over(chunk_window), "last_line")
    )
    spans = (
        chunk_stats.select(
            "*", posexplode(array_prepend("odd", initial_state)).alias("place", "line")
        )
        .withColumns(
            {"is_open": (col("place") - last_reset_pos) % 2 == 1, "end": end_line}
        )
        .filter("is_open AND (place > 0 OR odd_before < odd_in_file)")
        .select(*_CHUNK, explode(sequence("line.line_no", "end")), opened_by)
    )
    headers = chunk_stats.select(
        *_CHUNK, "header_line", lit(_HEADER).alias("mark")
    ).dropna()
    return materialize(spans.union(headers).toDF(*_LINE, "opened_by"), "marks")


def records(
    lines: DataFrame, chunk_stats: DataFrame, separator: str, num_fields: int
) -> DataFrame:
    """Second pass: return each record's ``file_path``, ``fields`` and rejection ``reason``, if any.

    Rejected records keep their raw text in ``record``. Headers and empty lines are dropped. A
    multiline record is valid only if its line breaks are inside well-formed quoted values, so a
    malformed record cannot silently absorb lines. Only the lines of multiline records are shuffled
    for reassembly.
    """

    def parse_records(
        df: DataFrame, record: Column, *extra_cols: Column | str
    ) -> DataFrame:
        unquoted = _strip_quoted_values(record, separator)
        is_unclosed = col("opened_by").isNotNull() & (
            unquoted.contains("\n") | ~record.contains("\n")
        )
        reason = (
            when(is_unclosed, UNCLOSED_QUOTE)
            .when(col("fields.misfit").isNull(), None)
            .when(occurrences(unquoted, separator) + 1 < num_fields, TOO_FEW_FIELDS)
            .otherwise(TOO_MANY_FIELDS)
        )
        rejected_record = when(col("reason").isNotNull(), record).alias("record")
        parsed = df.withColumn("fields", fields(record, separator, num_fields))
        parsed = parsed.withColumn("reason", reason)
        return parsed.select(
            "file_path", "fields", "reason", rejected_record, *extra_cols
        )

    is_single_line = col("opened_by").isNull()
    text = col("line_text")
    tagged = lines.join(_continuation_lines(chunk_stats), _LINE, "left").filter(
        when(is_single_line, ~text.isin("", "\r")).otherwise(
            col("opened_by") != _HEADER
        )
    )
    fragment = when(~is_single_line, struct("chunk", "line_no", "line_text")).alias(
        "piece"
    )
    staged = materialize(
        parse_records(tagged, when(is_single_line, text), "opened_by", fragment),
        "records",
    )
    multiline = (
        staged.filter(~is_single_line)
        .groupBy("file_path", "opened_by")
        .agg(
            array_join(sort_array(collect_list("piece"))["line_text"], "\n").alias(
                "text"
            )
        )
    )
    return (
        staged.filter(is_single_line)
        .drop("opened_by", "piece")
        .union(parse_records(multiline, col("text")))
    )


def values(names: Sequence[str]) -> list[Column]:
    """Expand the ``fields`` struct into named columns. Empty fields, quoted or not, become null."""
    return [
        null_if_empty(col(f"fields.c{i}")).alias(name) for i, name in enumerate(names)
    ]
