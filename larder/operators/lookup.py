"""Salted joins between a large, skewed DataFrame and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from larder.functions.sql_text import hash_sql
from larder.operators.sampling import take_bounded_sample
from larder.workspace import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20

_MAX_SALTS = 4096
_SAMPLES_PER_PARTITION = 32
_SALT_COLUMN = "_salt"

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the join keys that would each fill at least half a shuffle partition."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    salts: int

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> HotKeys:
        """Detect hot keys by sampling. There are at most a few per shuffle partition."""
        num_salts = min(get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
        keys_df = df.selectExpr(f"{hash_sql(columns)} AS key")
        sample_df = take_bounded_sample(keys_df, num_salts * _SAMPLES_PER_PARTITION)
        hot_keys_df = (
            sample_df.groupBy("key")
            .count()
            .filter(f"2 * count >= {_SAMPLES_PER_PARTITION}")
        )
        return cls(
            tuple(columns), tuple(row.key for row in hot_keys_df.collect()), num_salts
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: JoinType = "inner"
    ) -> DataFrame:
        """Join on the key columns, salting hot keys to spread them across shuffle partitions.

        Only the hot-key rows of ``lookup_df`` are replicated. Spark decides from the measured
        size of ``lookup_df`` whether to broadcast it instead.
        """
        if not self.hashes:
            return df.join(lookup_df, list(self.columns), how)
        is_hot = f"{hash_sql(self.columns)} IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        # Salting by input partition id spreads even identical rows and is stable across retries.
        salt = expr(f"if({is_hot}, spark_partition_id() % {self.salts}, 0)")
        exploded_salts = expr(
            f"explode(sequence(0, if({is_hot}, {self.salts - 1}, 0)))"
        )
        salted_df = df.withColumn(_SALT_COLUMN, salt)
        replicated_df = lookup_df.withColumn(_SALT_COLUMN, exploded_salts)
        return salted_df.join(replicated_df, [*self.columns, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Perform ``df.join(lookup_df, join_keys, how)``, salting any hot keys in ``df``."""
    return HotKeys.of(df, join_keys).join(df, lookup_df, how)


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is small, since Spark cannot estimate a checkpoint's size."""
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df
