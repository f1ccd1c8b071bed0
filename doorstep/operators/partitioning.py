"""Skew-resistant row numbering and many-to-many joins that stay parallel on hot keys."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.sources.storage import ensure_checkpoint_dir

# Target number of rows from each side of a join in one tile (a salt bucket of a single key).
TILE_ROWS = 1_000

# Target tiles per core and maximum rows per tile when the tile size scales with the join.
TILES_PER_CORE = 16
MAX_TILE_ROWS = 500_000

# Maximum number of hot keys to broadcast, at 16 bytes per key.
MAX_BROADCAST_KEYS = 500_000

# Number of quantiles used to choose an upper bound on the key for the first N rows of a table.
NUM_QUANTILES = 1_000


def number_rows(rows: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add a column of consecutive row numbers, starting at 1, in the given order.

    `row_number` would shuffle every row to a single partition. Instead, the rows are range-sorted
    and each partition is offset by the row count of the preceding ones. The checkpoint fixes the
    partitioning, so the numbers are stable across downstream reads and after executor loss.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = (
        rows.orderBy(*order)
        .withColumns(
            {"part": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
        .checkpoint()
    )
    # Collects only one row per partition, regardless of the input size.
    partition_stats = sorted(
        sorted_df.groupBy("part").agg(F.min(name), F.count("*")).collect()
    )
    offsets, next_row_number = [], 1
    for partition_id, first_id, row_count in partition_stats:
        offsets.append({"part": partition_id, "shift": next_row_number - first_id})
        next_row_number += row_count
    offset_schema = pa.schema({"part": pa.int32(), "shift": pa.int64()})
    return sorted_df.join(
        F.broadcast(
            spark.createDataFrame(pa.Table.from_pylist(offsets, offset_schema))
        ),
        "part",
    ).select(*rows.columns, (F.col(name) + F.col("shift")).alias(name))


def number_first_rows(rows: DataFrame, key: str, name: str, wanted: int) -> DataFrame:
    """Return the `wanted` rows with the smallest `key` (a non-null integer), numbered from 1.

    `limit` would move them all to a single partition, and `number_rows` alone would sort the whole
    table. A quantile sketch of the key gives an upper bound guaranteed to include enough rows, plus
    at most 3 / `NUM_QUANTILES` of the table. The filter is pushed down to the scan, so only the
    matching rows are sorted.
    """
    percentiles = [
        quantile_index / NUM_QUANTILES for quantile_index in range(1, NUM_QUANTILES)
    ]
    row_count, quantiles = rows.agg(
        F.count(key), F.percentile_approx(key, percentiles, 2 * NUM_QUANTILES)
    ).first()
    # One extra quantile covers the sketch's rank error, which is half a quantile interval.
    quantile_index = (
        math.ceil(wanted * NUM_QUANTILES / row_count) if row_count else NUM_QUANTILES
    )
    if quantile_index < len(percentiles):
        # Pad the bound because the sketch stores doubles, which lose precision on large integers.
        upper_bound = min(
            quantiles[quantile_index] + int(math.ulp(quantiles[quantile_index])),
            2**63 - 1,
        )
        rows = rows.filter(F.col(key) <= upper_bound)
    return number_rows(rows, [key], name).filter(F.col(name) <= wanted)


def number_rows_within_groups(
    rows: DataFrame, group_key: str, order: list[Column | str], name: str
) -> DataFrame:
    """Number the rows of each non-null group from 1, letting a large group span many tasks."""
    numbered_df = number_rows(rows, [group_key, *order], name)
    group_starts_df = (
        numbered_df.groupBy(group_key)
        .agg(F.min(name).alias("group_start"))
        .checkpoint()
    )
    return numbered_df.join(group_starts_df, group_key).select(
        *rows.columns, (F.col(name) - F.col("group_start") + 1).alias(name)
    )


def balanced_tile_rows(spark: SparkSession, meetings: float) -> int:
    """Return the `tile_rows` value that keeps all cores busy for a join of `meetings` row pairs.

    With a fixed tile size, the tile count and row replication grow with the product of the two
    sides' row counts. With a fixed tile count, replication is linear in the input size.
    """
    num_tiles = TILES_PER_CORE * spark.sparkContext.defaultParallelism
    return min(
        max(math.ceil(math.sqrt(meetings / num_tiles)), TILE_ROWS), MAX_TILE_ROWS
    )


def split_hot_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    census: DataFrame | None = None,
    spread: bool = True,
    tile_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join; the caller then joins on `key` and `tile`.

    Adaptive query execution splits partitions by byte size, but the cost of such a join is the
    product of two row counts, so a key with only a few megabytes can cause a straggler task. The
    rows of a hot key are therefore split into slices on both sides, and each slice is replicated
    once per slice of the other side. Every row pair matches in exactly one tile of that grid.

    `census` provides row counts in the columns `key`, `left_rows` and `right_rows`, which are summed
    per key. By default they are computed from the inputs. Estimates are sufficient: they affect
    load balancing, not the join result.
    With `spread`, tiles are repartitioned across tasks; Spark would otherwise coalesce them by size.
    Operations that are cheaper per pair than a join can set `tile_rows` above `TILE_ROWS`.
    """
    ensure_checkpoint_dir(left.sparkSession)
    tile_rows = tile_rows or TILE_ROWS
    if census is None:
        census = left.select(key, F.lit(1).alias("left_rows")).unionByName(
            right.select(key, F.lit(1).alias("right_rows")), allowMissingColumns=True
        )
    hot_keys_df = (
        census.groupBy(F.xxhash64(key).alias("key_hash"))
        .agg(
            F.ceil(F.sum("left_rows") / tile_rows).cast("int").alias("left_slices"),
            F.ceil(F.sum("right_rows") / tile_rows).cast("int").alias("right_slices"),
        )
        .filter(F.greatest("left_slices", "right_slices") > 1)
        .checkpoint()
    )
    num_hot_keys = hot_keys_df.count()
    if num_hot_keys == 0:
        return left.withColumn("tile", F.lit(0)), right.withColumn("tile", F.lit(0))
    if num_hot_keys <= MAX_BROADCAST_KEYS:
        hot_keys_df = F.broadcast(hot_keys_df)

    left_slices = F.coalesce("left_slices", F.lit(1)).cast("long")
    right_slices = F.coalesce("right_slices", F.lit(1)).cast("long")
    left_salt = F.pmod(F.xxhash64(*left.columns), left_slices)
    right_salt = F.pmod(F.xxhash64(*right.columns), right_slices)
    left_tiles = F.sequence(
        left_salt * right_slices, left_salt * right_slices + right_slices - 1
    )
    right_tiles = F.sequence(
        right_salt, right_salt + (left_slices - 1) * right_slices, right_slices
    )
    join_condition = F.xxhash64(key) == F.col("key_hash")
    salted_dfs = [
        df.join(hot_keys_df, join_condition, "left").select(
            *df.columns, F.explode(tiles).alias("tile")
        )
        for df, tiles in ((left, left_tiles), (right, right_tiles))
    ]
    if spread:
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_dfs = [df.repartition(num_partitions, key, "tile") for df in salted_dfs]
    return salted_dfs[0], salted_dfs[1]
