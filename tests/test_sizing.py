"""The partition helpers change nothing for inputs that are already well split."""

from __future__ import annotations

from postlens.ml import split as SP
from postlens.sources import tables


def test_spread_only_under_partitioned_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, numPartitions=cores * 2)
    assert tables.spread(many) is many
    few = spark.range(0, 1000, numPartitions=1)
    assert tables.spread(few).rdd.getNumPartitions() == cores


def test_fit_partitions_follow_row_count(spark):
    df = spark.range(0, 100, numPartitions=8)
    assert SP.fit_partitions(df, 100).rdd.getNumPartitions() == 1
    assert SP.fit_partitions(df, 3 * SP.ROWS_PER_FIT_TASK).rdd.getNumPartitions() == 3
    assert SP.fit_partitions(df, 100 * SP.ROWS_PER_FIT_TASK) is df
