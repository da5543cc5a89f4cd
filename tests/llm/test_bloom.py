"""Tests that the Bloom filter has no false negatives at any capacity."""

import numpy as np
import pytest

from sondeline.llm.bloom import BloomFilter


@pytest.mark.parametrize(
    "count, room, strangers_passing",
    [(0, 0, 0), (20_000, 20_000, 0.02), (20_000, 10, 1)],
)
def test_no_false_negatives_and_few_false_positives_unless_saturated(
    spark, count, room, strangers_passing
):
    bloom = BloomFilter.of(spark.range(-count, count, 2).toDF("key"), room)
    assert bloom.may_hold(np.arange(-count, count, 2)).all()
    assert bloom.may_hold(np.arange(1, 100_000, 2)).mean() <= strangers_passing
