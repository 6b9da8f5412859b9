"""Word counts of corpora too large to build in a test."""

import numpy as np

from listing_engine.llm.domain_scores import _COUNTS, _sum_up


def test_counts_beyond_32_bits():
    n = 3 << 30
    facts = np.array([(1, n), (2, 5), (3, n)], _COUNTS)
    found = _sum_up(np.array([0, 7, 0], np.uint64), np.array([0, 0, 1]), facts)
    assert found["corpus"].tolist() == [2 * n, 5, 2 * n] and found["target"].tolist() == [4, 2, 4]
