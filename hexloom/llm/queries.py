"""Queries that run each operator with production settings on the tables in a directory.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions.sql import named_columns
from hexloom.llm import bpe
from hexloom.llm.embedding_dedup import link_near_duplicates
from hexloom.llm.html_extraction import extract_main_text
from hexloom.llm.jaccard_join import similarity_classes
from hexloom.llm.line_dedup import remove_repeated_lines
from hexloom.llm.packing import pack_documents
from hexloom.llm.quality_rules import judge_quality, learn_quality_rules
from hexloom.llm.staging import limit_batch_bytes
from hexloom.llm.token_counts import UnigramModel, count_tokens
from hexloom.llm.token_files import read_token_files, write_token_files
from hexloom.llm.tokenizing import WordTokenizer, tokenizer_file
from hexloom.llm.toxicity import learn_toxicity, score_toxicity
from hexloom.runtime import new_workspace

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2

HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` and limit the session's Arrow batch size to suit long texts."""
    limit_batch_bytes(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    tokenizer = WordTokenizer(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    encoded = bpe.encode(read(spark, data_dir, "documents"), tokenizer).select(
        "*",
        *named_columns(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(concat_ws(',', CAST(ids AS ARRAY<STRING>)), 256)",
        ),
    )
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        *named_columns(decoded_sha256="sha2(text, 256)"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows seen earlier in the corpus, returning each document's text and removed spans."""
    return remove_repeated_lines(read(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign documents to 2,048-token sequences, each with at most one chunk per source and near-duplicate cluster."""
    tokenizer = WordTokenizer(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    return pack_documents(read(spark, data_dir, "documents"), tokenizer)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return similarity_classes(read(spark, data_dir, "documents"))


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files, then read back each document's start offset, length and checksum."""
    output_dir = new_workspace(spark, "tokens")
    tokenizer = WordTokenizer(tokenizer_file(WORD_TOKENIZER, tokenizer_dir))
    write_token_files(
        read(spark, data_dir, "documents"), output_dir, tokenizer, END_OF_DOCUMENT
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id",
        "start",
        *named_columns(n_tokens="octet_length(ids) DIV 4", ids_crc32="crc32(ids)"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's connected component and link count, using a cosine similarity threshold of 0.9."""
    return link_near_duplicates(read(spark, data_dir, "embeddings"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word count, and the token count and score of its most likely unigram segmentation."""
    model = UnigramModel.from_sentencepiece(
        tokenizer_file(PIECE_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read(spark, data_dir, "documents"), model)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base filters and the rules learned from labels."""
    docs = read(spark, data_dir, "documents")
    quality_df = judge_quality(
        docs, learn_quality_rules(docs, read(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` third of the labels."""
    docs = read(spark, data_dir, "documents")
    model = learn_toxicity(
        docs, read(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    )
    return score_toxicity(docs, model).select(
        "doc_id", *named_columns(held_out=HELD_OUT), "score", "predicted"
    )
