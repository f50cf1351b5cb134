"""Repeatable train/test split keyed on a row id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000


def hash_bucket(key: Column | str, seed: int = 42) -> Column:
    """A bucket in [0, 10000) from the first 32 bits of md5('<seed>:<key>').

    It depends only on the seed and the key, so every capture of one post lands
    on the same side, whatever the partitioning or the run.
    """
    k = F.col(key) if isinstance(key, str) else key
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string"))), 1, 8), 16, 10)
    return F.pmod(h.cast("bigint"), F.lit(BUCKETS))


def split_column(key: Column | str, test: float = 0.3, seed: int = 42) -> Column:
    """'test' for the share ``test`` of the key space, 'train' for the rest."""
    return F.when(hash_bucket(key, seed) < int(round(test * BUCKETS)), "test").otherwise("train")


def train_test_split(df: DataFrame, key: str, test: float = 0.3, seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train' or 'test')."""
    return df.withColumn("split", split_column(key, test, seed))


# Rows per task for iterative model fits: each optimiser step or tree level is a
# job over every partition, so tiny partitions cost more in scheduling than they
# save; large training sets still get one task per this many rows.
ROWS_PER_FIT_TASK = 250_000


def fit_partitions(df: DataFrame, rows: int) -> DataFrame:
    """``df`` coalesced to about one partition per ``ROWS_PER_FIT_TASK`` rows (never more than it has)."""
    want = max(1, -(-rows // ROWS_PER_FIT_TASK))
    return df.coalesce(want) if want < df.rdd.getNumPartitions() else df


# Partitions of the training rows of models that sample rows partition by partition.
SAMPLED_PARTITIONS = 32


def settled(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` in an order that only its values decide, not how its files or tasks were cut.

    Forests draw their bootstrap samples by partition and row order; after this, equal
    rows and seeds give equal forests on any cluster. ``keys`` must tell unequal rows apart.
    """
    return df.repartition(SAMPLED_PARTITIONS, *keys).sortWithinPartitions(*keys)
