"""Tests for batched Shapley value computation."""

from unittest.mock import Mock

import numpy as np

from hexloom.ml import attribution
from hexloom.ml.attribution import Leaf, PathSplit, shapley_values


def test_leaf_is_evaluated_per_decision_pattern_instead_of_per_row(monkeypatch):
    rng = np.random.default_rng(5)
    column_to_feature = [0, 0, 1, 2]
    splits = [
        PathSplit(
            int(rng.integers(4)), rng.random(), bool(rng.integers(2)), rng.random()
        )
        for _ in range(20)
    ]
    leaves = [Leaf(rng.normal(), tuple(splits[n : n + n % 5])) for n in range(15)]
    inputs = rng.random((200, 4))
    expected = np.vstack(
        [shapley_values(row[None], leaves, column_to_feature, 3) for row in inputs]
    )
    widths, original_prod = [], attribution.math.prod

    def prod_spy(factors, start):
        result = original_prod(factors, start=start)
        widths.append(result.shape[1])
        return result

    monkeypatch.setattr(attribution, "math", Mock(prod=prod_spy))
    np.testing.assert_allclose(
        shapley_values(inputs, leaves, column_to_feature, 3), expected, atol=1e-12
    )
    assert max(widths) <= 2**3
