"""Test that folds share category index lookup joins, using synthetic cells and streets."""

from unittest.mock import Mock

import pytest

from hexloom.ml.regressors import Ridge
from hexloom.ml.validation import FoldedData, predict_out_of_fold
from hexloom.operators.lookup import Lookup
from tests.helpers import assert_same_rows, collect_tuples


@pytest.mark.parametrize(("threshold", "tables"), [("10m", 1), ("2k", 2)])
def test_folds_share_lookup_joins_and_match_per_fold_encoding(
    spark, settings, monkeypatch, threshold, tables
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    cells = spark.range(0, 600, 1, 2).selectExpr(
        "string(id) AS hex_id",
        "sin(id) AS cost_of_living",
        "int(id % 3) AS fold",
        "IF(id = 0, 'only in fold 0', nullif(string(id % 2), '0')) AS kind",
        "string(id DIV 2) AS street",
    )
    join_spy = Mock(wraps=Lookup.add_to)
    monkeypatch.setattr(
        Lookup, "add_to", lambda *args, **kwargs: join_spy(*args, **kwargs)
    )
    data = FoldedData(cells)
    fits = data.fit(Ridge())
    predictions = predict_out_of_fold(data, fits).select("hex_id", "prediction")
    assert join_spy.call_count == tables

    expected = []
    for fold, fit in fits.items():
        per_fold_df = fit.model.transform(cells)
        expected += collect_tuples(
            per_fold_df.filter(f"fold = {fold}").select("hex_id", "prediction")
        )
        shared_rows = (
            data.scoring_inputs(fold, held_out=False)
            .select("label", "features")
            .collect()
        )
        assert dict(shared_rows) == dict(
            per_fold_df.filter(f"fold != {fold}")
            .select("cost_of_living", "features")
            .collect()
        )
    assert_same_rows(predictions, expected, tolerance=0)
