"""Partition a bounded number of arbitrarily large groups into shards of roughly equal weight.

Groups occupy consecutive ranges of cumulative weight, and the total is split into equal shards.
Each row is hashed to a position within its group's range. Small adjacent groups therefore share a
shard, while a hot group is spread evenly over as many shards as it needs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

_HASH_RANGE = 1 << 30


@dataclass(frozen=True)
class Shards:
    """Shards of size ``length``, where group ``g`` spans ``bounds[g]`` to ``bounds[g + 1]``."""

    bounds: np.ndarray
    length: int

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        group_col: str,
        num_groups: int,
        weight: Column,
        capacity: int,
    ) -> Shards:
        """Compute the fewest equal shards of at most ``capacity``. Group ids start at 0."""
        group_totals = (
            df.groupBy(group_col).agg(F.sum(weight).alias("weight")).toArrow()
        )
        weights = np.zeros(num_groups, np.int64)
        weights[group_totals[group_col].to_numpy()] = group_totals["weight"].to_numpy()
        total = max(1, int(weights.sum()))
        return cls(
            lengths_to_offsets(weights), math.ceil(total / math.ceil(total / capacity))
        )

    @property
    def weights(self) -> np.ndarray:
        """The weight of each group."""
        return np.diff(self.bounds)

    def assign(self, df: DataFrame, group_col: str, row_hash: Column) -> DataFrame:
        """Add a ``shard`` column, broadcasting a lookup table with one row per group."""
        nonempty = np.flatnonzero(self.weights)
        ranges = {
            group_col: nonempty,
            "low": self.bounds[nonempty],
            "span": self.weights[nonempty],
        }
        ranges_df = df.sparkSession.createDataFrame(pa.table(ranges))
        joined_df = df.join(F.broadcast(ranges_df), group_col)
        offset = F.col("low") + F.floor(
            F.pmod(row_hash, _HASH_RANGE) / _HASH_RANGE * F.col("span")
        )
        return joined_df.select(
            *df.columns, F.floor(offset / self.length).alias("shard")
        )

    def of_groups(self) -> RaggedArray:
        """Return the ids of the shards that can hold each group's rows."""
        first = self.bounds[:-1] // self.length
        last = (self.bounds[1:] - 1) // self.length
        counts = np.where(self.weights > 0, last - first + 1, 0)
        return RaggedArray.from_lengths(concat_ranges(first, counts), counts)
