"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Both classifiers are
trained on that directory's ``documents`` and ``labels`` tables, because the labels apply to the raw texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.llm.jaccard_join import drop_near_duplicates
from hexloom.llm.line_dedup import without_repeated_lines
from hexloom.llm.packing import pack_documents
from hexloom.llm.quality_rules import drop_low_quality, learn_quality_rules
from hexloom.llm.queries import BYTE_TOKENIZER, read
from hexloom.llm.staging import freeing_shuffles
from hexloom.llm.tokenizing import WordTokenizer, tokenizer_file
from hexloom.llm.toxicity import drop_toxic, learn_toxicity
from hexloom.runtime import new_workspace
from hexloom.sources import files
from hexloom.sources.formats import write_parquet


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality checks or the learned rules, including null and empty texts."""
    return drop_low_quality(
        docs,
        learn_quality_rules(
            read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
        ),
    )


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Null text is scored as an empty string."""
    return drop_toxic(
        docs,
        learn_toxicity(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")),
    )


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows (keeping the first), recompute ``n_chars``, and drop documents left empty."""
    return without_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including empty ones, so that no sequence has a duplicate source or text."""
    return pack_documents(
        docs, WordTokenizer(tokenizer_file(BYTE_TOKENIZER)), deduplicated=True
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("toxicity", keep_civil),
    ("line_dedup", remove_repeats),
    ("jaccard_join", keep_one_per_class),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on ``documents`` and return the sequence assignments for each retained document's tokens.

    Each stage's output is checkpointed as Parquet to a subfolder named after the stage, by default in the shared
    folder. Rerunning with the same ``output_folder`` skips completed stages, so use a new folder for new inputs.
    """
    folder = output_folder or new_workspace(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not files.exists(spark, f"{folder}/{name}/_SUCCESS"):
            with freeing_shuffles(spark):
                write_parquet(stage(spark, docs, sf_dir), f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
