"""Bloom filters built with Spark aggregations, and a filter cascade for exact membership tests."""

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import bind_once
from tablewright.plans.workspace import checkpoint, partitions_for


def build_bitset(df: DataFrame, positions: Column, num_bits: int) -> np.ndarray:
    """Build a bitset from each row's ``positions`` array. Only its 64-bit words are collected to the driver."""
    positions_df = df.select(F.explode(positions).alias("place"))
    bit_mask = F.expr("shiftleft(1L, int(place & 63))")
    words = np.zeros(-(-num_bits // 64), np.int64)
    for index, word in (
        positions_df.groupBy(F.shiftright("place", 6)).agg(F.bit_or(bit_mask)).collect()
    ):
        words[index] = word
    return words


@dataclass(frozen=True)
class HashSieve:
    """Bloom filter of at most 32 MB for use inside tasks. Probes with both 32-bit halves of a precomputed hash."""

    flags: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: str, capacity: int) -> "HashSieve":
        """Build a filter for up to ``capacity`` hashes. The false positive rate is 1 in 16,000, higher above 1M hashes."""
        mask = (1 << min(max(capacity.bit_length() + 8, 16), 28)) - 1
        positions = F.array(
            *(F.shiftright(hash_col, shift).bitwiseAND(mask) for shift in (0, 32))
        )
        return cls(build_bitset(df, positions, mask + 1).view(np.uint8))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        positions = hashes.view(np.uint32) & np.uint32(8 * len(self.flags) - 1)
        bits = self.flags.take(positions >> 3) >> (positions & 7).astype(np.uint8)
        return (bits[::2] & bits[1::2] & 1).view(bool)


@dataclass(frozen=True)
class _Level:
    number: int
    probes: int
    words: np.ndarray

    @staticmethod
    def _place(key: Column, level_index: int, probe: Column, num_bits: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(level_index), probe, key), F.lit(num_bits))

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, error_rate: float, level_index: int
    ) -> "_Level":
        num_probes = math.ceil(-math.log2(error_rate))
        num_bits = 64 * math.ceil(num_keys * num_probes / math.log(2) / 64)
        positions = F.transform(
            F.sequence(F.lit(1), F.lit(num_probes)),
            lambda i: cls._place(F.col("key"), level_index, i, num_bits),
        )
        return cls(level_index, num_probes, build_bitset(keys, positions, num_bits))

    def passes(self, key: Column) -> Column:
        # Spark constant-folds the JSON string into a single array literal, regardless of its length.
        words = F.from_json(F.lit(json.dumps(self.words.tolist())), "array<long>")

        def is_set(position: Column) -> Column:
            return (
                F.getbit(
                    F.get(words, F.shiftright(position, 6).cast("int")),
                    position.bitwiseAND(63).cast("int"),
                )
                == 1
            )

        probes = F.sequence(F.lit(1), F.lit(self.probes))
        return F.forall(
            probes,
            lambda i: bind_once(
                self._place(key, self.number, i, 64 * len(self.words)), is_set
            ),
        )


def _distinct_unmatched_keys(keys: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct ``keys`` not in ``members``. Unlike an anti join, this deduplicates before the shuffle."""
    combined = keys.withColumn("is_listed", F.lit(False)).unionByName(
        members.withColumn("is_listed", F.lit(True))
    )
    return (
        combined.groupBy("key")
        .agg(F.max("is_listed").alias("is_listed"))
        .filter("NOT is_listed")
        .select("key")
    )


@dataclass(frozen=True)
class BloomCascade:
    """Exact membership test, as a column expression, for keys from a known universe.

    The first level holds the member keys, the second the non-members that pass the first, the third the members
    that pass the second, and so on until no false positives remain. A key is a member if it passes an odd number
    of consecutive levels, starting from the first. Results may be wrong for keys outside the universe.
    """

    levels: tuple[_Level, ...]

    @classmethod
    def of(
        cls,
        members: DataFrame,
        universe: DataFrame,
        universe_size: int,
        error_rate: float = 0.01,
    ) -> "BloomCascade":
        """Build a cascade from two DataFrames with a ``key`` column.

        ``universe`` is scanned once and may contain duplicates; ``universe_size`` is its approximate size.
        The first level is sized to yield fewer false positives than there are members, so the cascade uses about
        ``1.44 * log2(universe_size / members.count() / error_rate)`` bits per member.
        """
        levels, num_keys = [], members.count()
        included = members
        excluded = universe
        level_error_rate = error_rate * min(1, num_keys / max(universe_size, 1))
        while num_keys:
            levels.append(_Level.of(included, num_keys, level_error_rate, len(levels)))
            false_positives = excluded.filter(levels[-1].passes(F.col("key")))
            if len(levels) == 1:
                num_partitions = partitions_for(
                    members.sparkSession,
                    num_keys,
                    fewest_rows=20_000,
                    most_rows=1_000_000,
                )
                false_positives = _distinct_unmatched_keys(
                    false_positives, members
                ).repartition(num_partitions)
            included, excluded, level_error_rate = (
                checkpoint(false_positives),
                included,
                error_rate,
            )
            num_keys = included.count()
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member
