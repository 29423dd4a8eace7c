"""Line deduplication: remove lines that appear on many sites. No Python runs on executors.

Texts are split on line feeds. Lines are trimmed of spaces, tabs and carriage returns and compared
by a 96-bit hash. Blank lines are never boilerplate, and null sites are not counted.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from regilink.operators.joins import skew_safe_join
from regilink.sources.scratch import materialize

MIN_SITES = 5

# Log2 of the number of registers in a HyperLogLog sketch.
SKETCH_BITS = 12

# Estimates within this many standard errors (plus one site) of the threshold get an exact count.
_SKETCH_ERROR_MARGIN = 6

_LINE_KEY = ["line_hash", "line_check"]


def _document_sort_key() -> Column:
    """Build the key that identifies and orders documents: id (nulls last), then text hash."""
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _explode_line_hashes(documents: DataFrame, site: Column | str) -> DataFrame:
    """Return one row per non-blank line, with all text replaced by hashes."""
    site = col(site) if isinstance(site, str) else site
    line = btrim("line", lit(" \t\r"))
    return (
        documents.select(
            _document_sort_key().alias("holder"),
            when(site.isNotNull(), xxhash64(site)).alias("site"),
            "text",
        )
        .select(
            "holder", "site", posexplode(split("text", "\n")).alias("place", "line")
        )
        .filter(line != "")
        .select(
            "holder",
            "site",
            "place",
            xxhash64(line).alias("line_hash"),
            F.hash(line).alias("line_check"),
        )
    )


def _filter_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    error_margin = 1 + min_sites * _SKETCH_ERROR_MARGIN * 1.04 / sqrt(2**sketch_bits)
    approx_counts = (
        lines.groupBy(*_LINE_KEY)
        .agg(hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"))
        .filter(col("sites") >= min_sites - error_margin)
        .withColumn("exact", col("sites") <= min_sites + error_margin)
    )
    approx_counts = materialize(approx_counts, "spread")
    exact_counts = (
        skew_safe_join(
            lines,
            approx_counts.filter("exact").select(*_LINE_KEY),
            _LINE_KEY,
            "left_semi",
        )
        .groupBy(*_LINE_KEY)
        .agg(count_distinct("site").alias("sites"), lit(True).alias("exact"))
        .filter(col("sites") >= min_sites)
    )
    return approx_counts.filter(~col("exact")).unionByName(exact_counts)


def find_boilerplate_lines(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return hashes of lines on at least ``min_sites`` sites, with ``sites`` and an ``exact`` flag.

    Each task builds HyperLogLog sketches of the sites per line and the aggregation merges them, so
    the cost per line is independent of how many documents and sites contain it. An exact distinct
    count is computed only for lines whose estimate is too close to the threshold to be reliable.
    """
    return _filter_frequent_lines(
        materialize(_explode_line_hashes(documents, site), "lines"),
        min_sites,
        sketch_bits,
    )


def remove_boilerplate(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = True,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add ``n_lines`` and ``n_removed``.

    With ``keep_first``, a line's first occurrence in the document with the smallest ``doc_id`` is
    kept, so that an article copied to many sites is not removed from the corpus entirely.

    No rows are dropped, and duplicate rows get the same result. A text with all its lines removed
    becomes empty; a null text stays null and has no lines. Other columns pass through unchanged,
    except that existing ``n_lines`` and ``n_removed`` are overwritten. The texts are shuffled once.
    """
    lines = materialize(_explode_line_hashes(documents, site), "lines")
    boilerplate_keys = _filter_frequent_lines(lines, min_sites, sketch_bits).select(
        *_LINE_KEY
    )
    lines_to_remove = skew_safe_join(lines, boilerplate_keys, _LINE_KEY, "left_semi")
    if keep_first:
        lines_to_remove = materialize(lines_to_remove, "occurrences")
        occurrence = struct("holder", "place")
        first_occurrences = lines_to_remove.groupBy(*_LINE_KEY).agg(
            F.min(occurrence).alias("first")
        )
        lines_to_remove = skew_safe_join(
            lines_to_remove, first_occurrences, _LINE_KEY
        ).filter(occurrence != col("first"))
    removals_by_doc = lines_to_remove.groupBy("holder").agg(
        collect_set("place").alias("cuts")
    )

    rows = documents.select(
        _document_sort_key().alias("holder"), struct("*").alias("row")
    )
    rows = skew_safe_join(rows, removals_by_doc, "holder", "left")
    rows = rows.withColumn("lines", split("row.text", "\n"))
    kept_positions = array_except(sequence(lit(0), array_size("lines") - 1), "cuts")
    cleaned_text = array_join(
        transform(kept_positions, lambda pos: col("lines")[pos]), "\n"
    )
    cleaned_row = (
        col("row")
        .withField(
            "text", when(col("cuts").isNull(), col("row.text")).otherwise(cleaned_text)
        )
        .withField("n_lines", coalesce(array_size("lines"), lit(0)))
        .withField("n_removed", coalesce(array_size("cuts"), lit(0)))
    )
    return rows.select(cleaned_row.alias("row")).select("row.*")
