"""Per-row Cartesian product of two arrays, with large rows spread across tasks to avoid skew."""

from pyspark.sql import DataFrame

# Maximum number of elements from each array in one tile.
TILE_SIZE = 256


def explode_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Explode the arrays ``left_col`` and ``right_col`` in place into one row per element pair.

    Rows that fit in one tile are exploded without a shuffle. Larger rows are split into tiles and
    repartitioned first. The input is scanned twice, so it should be materialized.
    """
    fits_in_tile = f"greatest(size({left_col}), size({right_col})) <= {TILE_SIZE}"
    tiles = df.filter(f"NOT ({fits_in_tile})")
    for column in (left_col, right_col):
        offsets = f"sequence(1, greatest(size({column}), 1), {TILE_SIZE})"
        chunks = f"transform({offsets}, start -> slice({column}, start, {TILE_SIZE}))"
        tiles = tiles.selectExpr(
            f"* EXCEPT ({column})", f"explode({chunks}) AS {column}"
        )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = df.filter(fits_in_tile).unionByName(tiles.repartition(num_partitions))
    for column in (left_col, right_col):
        pairs = pairs.selectExpr(
            f"* EXCEPT ({column})", f"explode({column}) AS {column}"
        )
    return pairs
