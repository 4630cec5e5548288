"""Results do not depend on partitioning; spreading happens on request only."""

from __future__ import annotations

import pytest

from reviewlake.operators.partitioning import spread


def test_spread_only_on_request(spark):
    narrow = spark.range(0, 1000, 1, 1)
    assert spread(narrow) is narrow
    assert spread(narrow, 6).rdd.getNumPartitions() == 6
