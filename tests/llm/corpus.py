"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

# Column names that the operators use internally, added to inputs to detect name collisions.
CONFLICTING_COLUMNS = "key lines rest row firsts spans counts score kept node salt bucket ids n_tokens cluster fingerprint a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "it's  he'll   'twas 'S ''s a's",
    "tab\there\x0bform\x0cfeed\r\nend  ",
    "a   b   c\u0085 d　 e​ f\x1c g᠎  h﻿  i",
    "ΟΔΟΣ İstanbul ǅ ß é é ≮ 한글 漢字かな 🙂🙂 \U0001fae0\U00031350a",
    "one <|endoftext|> two<|endoftext|>three  <|startoftext|>\n<|ENDOFTEXT|> <|endoftext",
    "\x00nul\x00 12345 3.14, x²; ½ #*$%&|<> a--b_c!!?",
]


def prose(seed: int, num_words: int, words_per_line: int = 12) -> str:
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu pa re si to vu an el ir".split()
    words = [
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3, 4))))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def make_edge_case_rows(
    long_text_words: int = 100_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a very long text, duplicate rows, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose(0, long_text_words),
                *(prose(seed, 80) for seed in range(1, 9)),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        rows[-1],
        rows[0],
        (5, prose(20, 60)),
        (None, prose(21, 60)),
        (None, None),
    ]


def make_documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    ddl: str = "doc_id bigint, text string",
) -> DataFrame:
    return with_conflicting_columns(table(spark, rows, ddl).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def find_component_ids(
    ids: Sequence[int], adjacency: Sequence[Sequence[bool]]
) -> list[int]:
    """Return the minimum ID reachable from each row of an adjacency matrix."""
    component_ids = list(ids)
    edges = [
        (a, b)
        for a, row in enumerate(adjacency)
        for b, is_linked in enumerate(row)
        if is_linked
    ]
    while active_edges := [
        (a, b) for a, b in edges if component_ids[b] < component_ids[a]
    ]:
        for a, b in active_edges:
            component_ids[a] = min(component_ids[a], component_ids[b])
    return component_ids
