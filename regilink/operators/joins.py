"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    getbit,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
)

# Target rows per tile from each side of a join. Keys that need only a few tiles are not split.
TILE_ROWS = 2_000
_MAX_UNSPLIT_TILES = 3
_SAMPLES_PER_TILE = 50
_TILE_KEY = ["_left_strip", "_right_strip"]

# Maximum number of skewed keys to broadcast. The most expensive keys are selected, so any other
# key accounts for less than 1/100,000 of the work and is joined as a single tile.
MAX_SPLIT_KEYS = 100_000

# Row count threshold for broadcasting a table of unbounded size.
MAX_BROADCAST_ROWS = 100_000

# Maximum size of the broadcast key bitmap, in 64-bit words.
_BITMAP_WORDS = 2**20


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound stages."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _join_columns(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def without_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that the next join broadcasts neither side.

    Spark estimates a table's size from its compressed files, ignoring any later explode. The
    in-memory size can be a hundred times larger.
    """
    return df.hint("merge")


def without_broadcast_if_large(
    df: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Apply :func:`without_broadcast` to a materialized DataFrame if it is large.

    Pass ``row_count``, if known, to avoid a count action.
    """
    row_count = df.count() if row_count is None else row_count
    return without_broadcast(df) if row_count > MAX_BROADCAST_ROWS else df


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark skips skew optimization when a join shares its partitioning with an upstream or downstream
    aggregation on the same key, as when hot keys are joined to their totals. Adding a hash of the
    key to the join keys gives the join its own partitioning without changing the result. A small
    side is still broadcast based on its runtime size. For outer, semi and anti joins, only the left
    side can be split.
    """
    join_keys = _join_columns(on)
    left, right = (
        df.withColumn("_key_hash", F.hash(*join_keys)) for df in (left, right)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is in ``right``. Either side may be skewed."""
    keys_df = right.select(*_join_columns(on)).distinct()
    return skew_safe_join(left, keys_df, on, "left_semi").select(*left.columns)


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``. Either side may be skewed."""
    keys_df = right.select(*_join_columns(on)).distinct()
    return skew_safe_join(left, keys_df, on, "left_anti").select(*left.columns)


def _prefilter_by_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``left`` without shuffling it, using a broadcast bitmap of the keys in ``right``.

    Like a Bloom filter, this allows false positives but never drops a matching row.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    bit_index = pmod(key_hash, 64).cast("int")
    bitmap = right.groupBy(word_index.alias("_word")).agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
            "_bits"
        )
    )
    might_match = (word_index == col("_word")) & (getbit("_bits", bit_index) == 1)
    return left.join(broadcast(bitmap), might_match, "left_semi")


def find_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame | None:
    """Return the skewed keys with their salt bucket count per side, or None if there are none.

    Row counts are estimated from a sample, since they only affect how work is distributed. The
    result is collected to the driver so that both sides and any retried tasks use the same list.
    """
    sample_fraction = min(_SAMPLES_PER_TILE / tile_rows, 1.0)

    def sample_keys(df: DataFrame, side: str) -> DataFrame:
        return df.select(*on, lit(side).alias("side")).sample(sample_fraction, seed=0)

    def estimate_salt_count(side: str) -> Column:
        salt_count = ceil(count_if(col("side") == side) / (sample_fraction * tile_rows))
        return greatest(salt_count, lit(1)).alias(f"_{side}_strips")

    tile_count = col("_left_strips") * col("_right_strips")
    skewed_keys = (
        sample_keys(left, "left")
        .unionByName(sample_keys(right, "right"))
        .groupBy(*on)
        .agg(estimate_salt_count("left"), estimate_salt_count("right"))
        .filter(tile_count > _MAX_UNSPLIT_TILES)
        .orderBy(tile_count.desc())
        .limit(MAX_SPLIT_KEYS)
        .toArrow()
    )
    return (
        broadcast(left.sparkSession.createDataFrame(skewed_keys))
        if len(skewed_keys)
        else None
    )


def _sort_merge_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], condition: Column | None
) -> DataFrame:
    if condition is None:
        return left.join(right, list(on))
    # A sort-merge join keeps rows with the same key together, making pairwise comparisons cheap.
    return left.join(right.hint("merge"), list(on)).filter(condition)


def _replicate_to_tiles(
    df: DataFrame, side: str, on: Sequence[str], skewed_keys: DataFrame | None
) -> DataFrame:
    """Salt the ``left`` or ``right`` side and replicate each row across the other side's salts."""
    if skewed_keys is None:
        return df.withColumns(dict.fromkeys(_TILE_KEY, lit(0)))
    other_side = "right" if side == "left" else "left"
    salt_count, other_salt_count = (
        coalesce(f"_{s}_strips", lit(1)) for s in (side, other_side)
    )
    return df.join(skewed_keys, list(on), "left").select(
        *df.columns,
        pmod(xxhash64(*df.columns), salt_count).alias(f"_{side}_strip"),
        explode(sequence(lit(0), other_salt_count - 1)).alias(f"_{other_side}_strip"),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    condition: Column | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join on equal keys and a condition, salting skewed keys into tiles of bounded size.

    The cost of a key is its left row count times its right row count, which AQE cannot detect from
    input size. Each side of a skewed key is therefore hashed into salt buckets, and each combination
    of a left and a right bucket forms a tile. Every row pair is compared in exactly one tile, and
    only pairs that satisfy ``condition`` are emitted. The sides must share only the key columns.
    """
    skewed_keys = find_skewed_keys(left, right, on, tile_rows)
    if skewed_keys is None:
        return _sort_merge_join(left, right, on, condition)
    tiled_dfs = (
        _replicate_to_tiles(df, side, on, skewed_keys).repartition(
            task_count(df.sparkSession), *on, *_TILE_KEY
        )
        for side, df in (("left", left), ("right", right))
    )
    return _sort_merge_join(*tiled_dfs, [*on, *_TILE_KEY], condition).drop(*_TILE_KEY)


def cogroup_by_tile(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cogroup both sides into a ``left`` and a ``right`` array per :func:`tiled_join` tile.

    The stored result scales with the number of rows rather than pairs, and can be exploded into
    pairs without a shuffle.
    """
    left = _prefilter_by_key(left, right, on)
    skewed_keys = find_skewed_keys(left, right, on, tile_rows)

    def build_tile_structs(df: DataFrame, side: str) -> DataFrame:
        row_struct = struct(*df.drop(*on).columns).alias(side)
        return _replicate_to_tiles(df, side, on, skewed_keys).select(
            *on, *_TILE_KEY, row_struct
        )

    return (
        build_tile_structs(left, "left")
        .unionByName(build_tile_structs(right, "right"), allowMissingColumns=True)
        .repartition(task_count(left.sparkSession), *on, *_TILE_KEY)
        .groupBy(*on, *_TILE_KEY)
        .agg(collect_list("left").alias("left"), collect_list("right").alias("right"))
        .filter((size("left") > 0) & (size("right") > 0))
        .select("left", "right")
    )
