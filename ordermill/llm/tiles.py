"""Split pairwise comparisons within a group into tasks of bounded size.

Core rows are compared with each other and with non-core rows; two non-core rows are never compared.
Both kinds are hashed into blocks, and a tile pairs one block of core rows with one other block.
A typical group fits in one tile, and a hot group is split into many. Pairs are never materialized
as rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.workspace import materialize


def assign_tiles(
    df: DataFrame,
    group_col: str,
    weight: Column,
    capacity: int,
    core_meets_core: bool = True,
) -> DataFrame:
    """Replicate each row to its tiles, adding ``tile``, ``is_left`` and ``is_right``.

    ``df`` must have ``id`` and ``is_core`` columns and is read twice. ``capacity`` is the
    approximate maximum weight of a block. Each pair to compare has one row on the left and the
    other on the right of one tile.
    """
    is_core = F.col("is_core")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight)) / capacity)

    sizes_df = df.groupBy(group_col).agg(
        count_blocks(is_core).alias("core_blocks"),
        count_blocks(~is_core).alias("blocks"),
    )
    if core_meets_core:
        sizes_df = sizes_df.withColumn("blocks", F.greatest("core_blocks", "blocks"))
    joined_df = df.join(materialize(sizes_df.dropna(), "groups"), group_col)

    core_blocks = F.col("core_blocks")
    blocks = F.col("blocks")
    block_id = F.pmod(
        F.xxhash64(group_col, "id"), F.when(is_core, core_blocks).otherwise(blocks)
    )
    # A core row's first replicas go on the left; the rest go on the right of earlier blocks.
    num_replicas = F.when(
        is_core, blocks + block_id if core_meets_core else blocks
    ).otherwise(core_blocks)
    replica = F.col("turn")
    is_left = is_core & (replica < blocks)
    left_block = (
        F.when(is_left, block_id).when(is_core, replica - blocks).otherwise(replica)
    )
    right_block = F.when(is_left, replica).otherwise(block_id)
    return joined_df.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    ).select(
        *df.columns,
        F.struct(group_col, left_block.alias("left"), right_block.alias("right")).alias(
            "tile"
        ),
        is_left.alias("is_left"),
        (right_block == block_id if core_meets_core else ~is_core).alias("is_right"),
    )


class TileSides(NamedTuple):
    """Row indices for each side of a tile, and a mask of the rows on both sides."""

    left: np.ndarray
    right: np.ndarray
    on_both: np.ndarray

    @classmethod
    def of(cls, tile: pa.RecordBatch) -> TileSides:
        """Split the rows of one tile into its left and right sides."""
        is_left = np.asarray(tile["is_left"])
        is_right = np.asarray(tile["is_right"])
        return cls(
            np.flatnonzero(is_left), np.flatnonzero(is_right), is_left & is_right
        )

    def once(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask over the pairs that excludes self-pairs and symmetric duplicates."""
        return (left < right) | ~(self.on_both[left] & self.on_both[right])
