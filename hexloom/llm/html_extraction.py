"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier assigns each block its log odds of being content, which set the capacity of the block's edge from
the source or to the sink. Smoothness edges connect blocks that are adjacent or are siblings in the element tree.
The minimum cut therefore keeps a short line inside an article and drops a long one inside a menu.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import compress
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.llm.batches import text_slices
from hexloom.llm.html_blocks import Element, Page
from hexloom.llm.html_layout import Layout
from hexloom.llm.min_cut import min_cut_labels

_LEGAL_PHRASE = re.compile(r"©|rights reserved|use cookies|uses cookies|privacy policy")
_CAPACITY_UNITS = 10
_FITTING_STEPS = 2000


class BlockFeatures(NamedTuple):
    """A block's classifier features, each in [0, 1]. Also used to hold the log-odds coefficient of each feature."""

    always: float
    in_core: float
    in_article_markup: float
    in_furniture: float
    headline: float
    link_share: float
    length: float
    sentence_end: float
    legal_phrase: float


@dataclass(frozen=True)
class Weights:
    """Classifier coefficients and smoothness penalties. The defaults are hand-tuned; see ``learn_weights``."""

    log_odds: BlockFeatures = BlockFeatures(
        always=-3.0,
        in_core=5.5,
        in_article_markup=1.0,
        in_furniture=-12.0,
        headline=5.0,
        link_share=-5.0,
        length=1.5,
        sentence_end=0.5,
        legal_phrase=-2.0,
    )
    adjacent: float = 1.5
    siblings: float = 0.7


def extract_main_text(pages: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """Replace the ``html`` column with the page's main ``text`` and ``n_chars``, overwriting those columns if present.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    ``<br>`` ends a block. Null HTML and pages without content yield an empty string. Rows are processed independently.
    """
    extracted = pages.withColumn("text", main_text(F.col("html"), weights)).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: Column, weights: Weights = Weights()) -> Column:
    """Return a column expression that extracts the main text from ``html``."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = (
            extract_page_text(markup, weights)
            for batch in text_slices(pages)
            for markup in batch.to_pylist()
        )
        return pa.array(texts, pa.string())

    return extract(html.cast("string"))


def extract_page_text(html: str, weights: Weights = Weights()) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    scores = [
        round(_CAPACITY_UNITS * sum(map(mul, weights.log_odds, features)))
        for features in _extract_block_features(page)
    ]
    edges = (
        (a, b, round(_CAPACITY_UNITS * cost))
        for a, b, cost in _smoothness_edges(page, weights)
    )
    return "\n".join(
        block.text for block in compress(page.blocks, min_cut_labels(scores, edges))
    )


def learn_weights(labelled_pages: DataFrame, prior: Weights = Weights()) -> Weights:
    """Fit the classifier on ``html`` pages with known main ``text``, regularising towards ``prior``.

    Features are rounded to one decimal and aggregated in Spark, so any number of pages reduces to a few thousand rows.
    """

    @F.udf("array<array<double>>", useArrow=True)
    def build_examples(html: str, text: str) -> list[list[float]]:
        page = Page(html)
        content_lines = set(text.split("\n"))
        rows = (
            (block.text in content_lines, *features)
            for block, features in zip(page.blocks, _extract_block_features(page))
        )
        return [[round(float(value), 1) for value in row] for row in rows]

    blocks = (
        labelled_pages.select("html", "text")
        .dropna()
        .select(F.explode(build_examples("html", "text")).alias("example"))
    )
    aggregated = sorted(
        [count, *example]
        for example, count in blocks.groupBy("example").count().collect()
    )
    aggregated = np.reshape(aggregated, (-1, 2 + len(BlockFeatures._fields)))
    counts = aggregated[:, 0]
    is_content = aggregated[:, 1]
    features = aggregated[:, 2:]
    # Take Newton steps using an upper bound on the logistic loss Hessian, so that every step reduces the loss.
    inverse_hessian = np.linalg.inv(
        features.T * counts @ features / 4 + np.eye(len(BlockFeatures._fields))
    )
    log_odds = np.array(prior.log_odds)
    for _ in range(_FITTING_STEPS):
        errors = (1 + np.tanh(features @ log_odds / 2)) / 2 - is_content
        log_odds -= inverse_hessian @ (
            counts * errors @ features + log_odds - prior.log_odds
        )
    return replace(prior, log_odds=BlockFeatures(*log_odds.tolist()))


def _extract_block_features(page: Page) -> Iterator[BlockFeatures]:
    layout = Layout(page)
    for index, (text, element, link_density, _) in enumerate(page.blocks):
        yield BlockFeatures(
            always=1,
            in_core=layout.in_core[element],
            in_article_markup=layout.in_article_markup[element],
            in_furniture=layout.in_furniture[element] and index != layout.headline,
            headline=index == layout.headline,
            link_share=link_density,
            length=min(math.log1p(len(text) / 20) / 3, 1),
            sentence_end=text[-1] in ".!?。",
            legal_phrase=len(text) < 300 and bool(_LEGAL_PHRASE.search(text.lower())),
        )


def _smoothness_edges(page: Page, weights: Weights) -> Iterator[tuple[int, int, float]]:
    """Yield edges to the previous block (weight decays with tree distance) and to the previous matching sibling."""
    last_seen: dict[Element, int] = {}
    for index, block in enumerate(page.blocks):
        if index:
            yield index - 1, index, weights.adjacent / max(block.steps - 1, 1)
        sibling_key = page.elements[block.element]
        if sibling_key in last_seen:
            yield last_seen[sibling_key], index, weights.siblings
        last_seen[sibling_key] = index
