"""Approximate distinct counts per area using HyperLogLog sketches that can be stored and merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from regilink.functions.text import departement

# 2 ** 14 registers: at most 16 kB per sketch, with a standard error under 1%.
REGISTER_BITS = 14

# Maps each output column to the silver column whose distinct values it counts.
_DISTINCT_COUNT_COLUMNS = {"legal_units": "siren", "names": "enseigne"}


def _sketch(column: str) -> Column:
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), REGISTER_BITS
    )


def departement_summaries(establishments: DataFrame) -> DataFrame:
    """Compute the row count and sketches of legal units and trade names per department."""
    return establishments.groupBy(departement(col("code_postal")).alias("area")).agg(
        count("*").alias("row_count"),
        *(
            _sketch(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )


def distinct_count_estimates(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts per department, and nationwide by merging the sketches."""
    department_df = summaries.select(lit("departement").alias("level"), "*")
    country_df = summaries.agg(
        lit("country").alias("level"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS),
    )
    return department_df.unionByName(country_df, allowMissingColumns=True).withColumns(
        {name: hll_sketch_estimate(name) for name in _DISTINCT_COUNT_COLUMNS}
    )
