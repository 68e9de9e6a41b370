"""Tests for diagnostic statistics on a small synthetic feature table."""

import random

import pandas as pd

from hexloom.operators.diagnostics import compute_label_correlations
from hexloom.operators.lookup import Lookup
from tests.helpers import assert_same_rows, table

FEATURES_SCHEMA = (
    "hex_id string, cost_of_living double, train boolean, a double, b double"
)


def test_rank_correlations_with_ties_and_nulls_use_one_lookup_per_cell(
    spark, no_broadcasts, monkeypatch
):
    rng = random.Random(6)
    lookup_counts = []
    original_add_to = Lookup.add_to
    rows = [
        (
            f"c{n}",
            n % 11 / 4,
            True,
            rng.choice([None, n % 11 + rng.random()]),
            n % 3 / 2,
        )
        for n in range(90)
    ]

    def add_to_spy(lookup, cells, **keys):
        lookup_counts.append(cells.count() * len(keys))
        return original_add_to(lookup, cells, **keys)

    monkeypatch.setattr(Lookup, "add_to", add_to_spy)
    expected = []
    for column_index, name in enumerate("ab", start=3):
        pairs = pd.DataFrame(rows)[[1, column_index]].dropna()
        expected.append(
            (
                name,
                len(pairs),
                *(pairs.corr(method).iat[0, 1] for method in ("pearson", "spearman")),
            )
        )
    assert_same_rows(
        compute_label_correlations(table(spark, rows, FEATURES_SCHEMA)), expected
    )
    assert lookup_counts == [len(rows)]
