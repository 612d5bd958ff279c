"""Pairwise comparison of the series in a group, using dense tiles of bounded size.

Series are hashed into blocks, and each tile holds one or two blocks. A task multiplies two small
matrices, so rows are only created for pairs that end up in the result, and a group of any size is
distributed across many tasks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.plans.joins import salted_join


class Tile(NamedTuple):
    """Two blocks of one group.

    ``owned[i, j]`` is true where the pair is assigned to this cell, so each pair is processed
    exactly once across all tiles.
    """

    left: pa.Table
    right: pa.Table
    owned: np.ndarray

    def symbol_pairs(
        self, row_indices: np.ndarray, col_indices: np.ndarray
    ) -> dict[str, pa.Array]:
        """Return the symbol pairs of the given cells, with the lower symbol first."""
        left = self.left["symbol"].take(row_indices)
        right = self.right["symbol"].take(col_indices)
        return {
            "symbol_a": pc.min_element_wise(left, right),
            "symbol_b": pc.max_element_wise(left, right),
        }


def map_tiles(
    series_df: DataFrame,
    group_cols: Sequence[str],
    compare_fn: Callable[[Tile], pa.Table],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``compare_fn`` to tiles that together cover each symbol pair in a group exactly once.

    ``series_df`` has one row per group and symbol and is read more than once.
    """
    num_blocks = F.ceil(F.col("count") / block_size).alias("blocks")
    block_counts_df = (
        series_df.groupBy(*group_cols)
        .count()
        .filter("count > 1")
        .select(*group_cols, num_blocks)
    )
    tiled_df = (
        salted_join(
            series_df,
            block_counts_df,
            group_cols,
            spread_by="symbol",
            rows_per_lane=block_size,
        )
        .withColumn("block", F.pmod(F.hash("symbol"), F.col("blocks")))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("left_block", F.least("block", "other_block"))
        .withColumn("right_block", F.greatest("block", "other_block"))
    )

    def compare_blocks(table: pa.Table) -> pa.Table:
        left = table.filter(pc.equal(table["block"], table["left_block"]))
        right = table.filter(pc.equal(table["block"], table["right_block"]))
        pair_mask = np.ones((left.num_rows, right.num_rows), dtype=bool)
        if table["left_block"][0] == table["right_block"][0]:
            pair_mask = np.triu(pair_mask, k=1)
        return compare_fn(Tile(left, right, pair_mask))

    return tiled_df.groupBy(*group_cols, "left_block", "right_block").applyInArrow(
        compare_blocks, schema
    )
