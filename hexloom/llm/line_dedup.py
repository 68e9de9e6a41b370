"""Deduplicate runs of lines across a corpus using only built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hexloom.functions.sql import ident, named_columns, with_formula
from hexloom.llm.documents import DOCUMENT_KEY, TEXT, keyed_texts

WINDOW_LINES = 3

# ``filled`` holds the zero-based indices of non-blank lines. Window n covers lines filled[n], filled[n + 1], ...
_LINES = [
    {"lines": "split(text, '\\n')"},
    {
        "filled": "array_compact(transform(lines, (line, n) -> IF(line RLIKE r'\\S', n, NULL)))"
    },
]


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed_spans`` for each row.

    Sliding windows of ``window_size`` non-blank lines are matched exactly using a 128-bit hash. The first occurrence
    is determined by ``doc_id``, then by position. Every later occurrence, in any document, is removed. Overlapping or
    adjacent duplicate windows are merged into a span from line ``first`` to ``last`` (zero-based, inclusive).

    Texts shorter than one window are unchanged, and null text becomes empty. Rows with the same id and text are treated
    as one document and all get the same result.
    """
    return _deduplicate(docs.select("doc_id", "text"), window_size).select(
        *named_columns(doc_id="key.id"), "text", "n_lines", "n_removed", "removed_spans"
    )


def without_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Apply ``remove_repeated_lines``, keeping the input columns and dropping documents that lose all non-blank lines."""
    columns = [
        "text" if name.lower() == "text" else f"rest.{ident(name)}"
        for name in docs.columns
    ]
    rows = _deduplicate(docs, window_size).select(
        *named_columns(row=f"struct({', '.join(columns)})"), "emptied"
    )
    # Avoid a filter: predicate pushdown would inline the intermediate expressions and re-evaluate them at every use.
    return rows.selectExpr("inline(IF(emptied, NULL, array(row)))")


def _deduplicate(docs: DataFrame, window_size: int) -> DataFrame:
    if window_size < 1:
        raise ValueError("window must be at least 1")
    rows = docs.select(
        *named_columns(key=DOCUMENT_KEY, text=TEXT, rest="struct(* EXCEPT (text))")
    )
    span_expr = f"struct(filled[a] AS first, filled[b + {window_size - 1}] AS last)"
    steps = [
        *_LINES,
        {
            "repeats": f"array_except({_window_numbers(window_size)}, coalesce(firsts, array()))"
        },
        {
            "opening": f"filter(repeats, (w, n) -> n = 0 OR w - get(repeats, n - 1) > {window_size})",
            "closing": f"filter(repeats, (w, n) -> coalesce(get(repeats, n + 1) - w > {window_size}, true))",
        },
        {"spans": f"zip_with(opening, closing, (a, b) -> {span_expr})"},
        {"remaining": """flatten(zip_with(
                array_prepend(transform(spans, span -> span.last + 1), 0),
                array_append(spans.first, size(lines)),
                (start, end) -> slice(lines, start + 1, end - start)
            ))"""},
    ]
    return with_formula(
        rows.join(_first_windows(docs, window_size), "key", "left"),
        steps,
        text="array_join(remaining, '\\n')",
        n_lines="bigint(IF(text = '', 0, size(lines)))",
        n_removed="bigint(size(lines) - size(remaining))",
        removed_spans="spans",
        emptied="size(spans) > 0 AND NOT exists(remaining, line -> line RLIKE r'\\S')",
    )


def _first_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the indices of first-occurrence windows for each document ``key``; all other windows are duplicates.

    Finding first occurrences needs only a minimum per hash, which is partially aggregated before the shuffle. The hash
    is never a join key, so even a window shared by a third of the corpus causes no skew.
    """
    digest_expr = f"unhex(md5(array_join(transform(slice(filled, w + 1, {window_size}), n -> lines[n]), '\\n')))"
    digests_expr = f"IF(size(lines) < {window_size}, NULL, transform({_window_numbers(window_size)}, w -> {digest_expr}))"
    windows = with_formula(keyed_texts(docs), _LINES, lines="lines", filled="filled")
    windows = windows.selectExpr(
        "key", f"posexplode({digests_expr}) AS (number, digest)"
    )
    first_occurrences = (
        windows.groupBy("digest")
        .agg(*named_columns(first="min(struct(key, number))"))
        .select("first.*")
    )
    return first_occurrences.groupBy("key").agg(
        *named_columns(firsts="collect_list(number)")
    )


def _window_numbers(window_size: int) -> str:
    return f"IF(size(filled) < {window_size}, array(), sequence(0, size(filled) - {window_size}))"
