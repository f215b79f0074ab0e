"""Generate within-group pairs using a self-join split into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from halfstar.operators.skew import choose_num_partitions

# Each group is split into chunks of about this many members; a tile joins two chunks.
TILE_SIZE = 256


def estimate_pair_count(size_col: str) -> Column:
    """Build an aggregate that estimates the total pair count from the group sizes in `size_col`."""
    return coalesce(F.sum(F.pow(size_col, 2) / 2), lit(0.0))


def generate_tiled_pairs(
    df: DataFrame, group_col: str, member_col: str, size_col: str, n_pairs: float
) -> DataFrame:
    """Return each within-group pair once, as structs `a` and `b` with the smaller member in `a`.

    The structs contain all columns except `group_col` and `size_col` (the group's member count).
    A large group's tiles are spread across partitions, and `n_pairs`, the estimated output row
    count, determines the number of partitions. The cost is quadratic in group size, so callers
    should first filter out any rows of `df` that can be handled another way.
    """
    n_chunks = ceil(col(size_col) / TILE_SIZE).cast("int")
    payload_cols = [name for name in df.columns if name not in (group_col, size_col)]
    tile_key = [group_col, "low_chunk", "high_chunk"]
    tiles = (
        df.withColumn("chunk", pmod(F.hash(member_col), n_chunks))
        .withColumn("other_chunk", explode(sequence(lit(0), n_chunks - 1)))
        .select(
            group_col,
            least("chunk", "other_chunk").alias("low_chunk"),
            greatest("chunk", "other_chunk").alias("high_chunk"),
            "chunk",
            *payload_cols,
        )
        .repartition(choose_num_partitions(df.sparkSession, n_pairs), *tile_key)
    )
    belongs_to_tile = (col("low_chunk") == col("high_chunk")) | (
        col("a.chunk") != col("b.chunk")
    )
    structs = (
        struct(*(f"{side}.{name}" for name in payload_cols)).alias(side)
        for side in "ab"
    )
    return (
        tiles.alias("a")
        .join(tiles.alias("b").hint("merge"), tile_key)
        .where((col(f"a.{member_col}") < col(f"b.{member_col}")) & belongs_to_tile)
        .select(group_col, *structs)
    )
