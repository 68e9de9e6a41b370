"""Helpers for reading document text, building document keys and sampling labelled training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.sql import ident, named_columns

TEXT = "coalesce(string(text), '')"
KEY_TYPE = "struct<unnamed: boolean, id: bigint, digest: bigint>"


def key_expr(id_column: str, content_expr: str) -> str:
    """Build SQL for a non-null key that sorts by id, nulls last. A content hash distinguishes rows with the same id."""
    return f"struct({id_column} IS NULL AS unnamed, {id_column} AS id, xxhash64({content_expr}) AS digest)"


DOCUMENT_KEY = key_expr("bigint(doc_id)", TEXT)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``key`` and ``text`` for each row. Rows with the same id and text share a key."""
    return docs.select(*named_columns(key=DOCUMENT_KEY, text=TEXT))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by smallest hash, and return their ``text`` and boolean ``label``.

    Null ids, null labels and ids with conflicting labels are dropped. If an id has several texts, the minimum is used.
    """
    sampled_labels = (
        labels.select(
            *named_columns(
                doc_id="bigint(doc_id)", label=f"int({ident(label_column)}) != 0"
            )
        )
        .dropna()
        .groupBy("doc_id")
        .agg(*named_columns(label="max(label)", agreed="min(label) = max(label)"))
        .filter("agreed")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select(*named_columns(doc_id="bigint(doc_id)", text=TEXT)).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(*named_columns(text="min(text)"))
