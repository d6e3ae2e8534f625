"""Cluster sizing settings grow with the input and stay within bounds."""

from __future__ import annotations

from tarifflow.session import scale_conf


def test_scale_conf_sizes_with_the_input():
    small = scale_conf(10 << 20, 8)
    large = scale_conf(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == 50_000
    assert int(small["spark.sql.files.maxPartitionBytes"]) == 128 << 20
    assert int(large["spark.sql.files.maxPartitionBytes"]) == 256 << 20
    middle = scale_conf(2 << 40, 1000)
    assert int(middle["spark.sql.shuffle.partitions"]) == 2048
