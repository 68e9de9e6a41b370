"""Test that multi-step operators do not depend on executor-local state between steps."""

import pytest
from pyspark.sql import DataFrameWriter

from hexloom.llm import queries
from tests.helpers import assert_same_rows, data_dir, simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.packed_sequences,
        queries.near_duplicate_documents,
        queries.token_file_round_trip,
        queries.near_duplicate_embeddings,
        queries.unigram_token_counts,
    ],
)
def test_recovers_from_executor_loss_after_each_parquet_write(
    spark, monkeypatch, query
):
    expected = query(spark, data_dir("sf0.001")).collect()
    original_write = DataFrameWriter.parquet
    written_paths = []

    def write_and_simulate_executor_loss(writer, path, **options):
        original_write(writer, path, **options)
        written_paths.append(path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_simulate_executor_loss)
    assert_same_rows(query(spark, data_dir("sf0.001")), expected)
    assert expected and written_paths
