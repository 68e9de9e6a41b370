import random

import duckdb

from hexloom.llm import queries, sql
from hexloom.llm.line_dedup import remove_repeated_lines, without_repeated_lines
from tests.helpers import (
    assert_same_rows,
    data_dir,
    connect_duckdb,
    explain_plan,
    collect_tuples,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, make_documents


def make_lines(letters: str) -> str:
    """Return text with one character per line. Spaces become blank lines."""
    return "\n".join(letters)


def test_removes_repeated_windows_and_merges_overlapping_or_adjacent_spans(spark):
    cases = [
        (1, "abcde", "abcde", []),
        (2, "xabcdey", "xy", [(1, 5)]),
        (3, "ab", "ab", []),
        (4, "a b  cz", "z", [(0, 5)]),
        (5, "pqrspqr", "pqrs", [(4, 6)]),
        (6, "abcpqr-cde", "-", [(0, 5), (7, 9)]),
        (7, "klm", "klm", []),
        (7, "klm", "klm", []),
        (None, "klm", "", [(0, 2)]),
    ]
    result = remove_repeated_lines(
        make_documents(
            spark, [(doc_id, make_lines(text)) for doc_id, text, _, _ in cases]
        )
    )
    expected = [
        (
            doc_id,
            make_lines(remaining),
            len(text),
            len(text) - len(remaining),
            [{"first": first, "last": last} for first, last in spans],
        )
        for doc_id, text, remaining, spans in cases
    ]
    assert_same_rows(result, expected)
    assert not any(
        node in explain_plan(result)
        for node in ("Python", "Pandas", "InArrow", "Window")
    )


def test_random_and_edge_case_texts_match_sql(spark, no_broadcasts):
    rng = random.Random(0)
    texts = [
        make_lines("".join(rng.choices("abcdefgh ", k=rng.randrange(15))))
        for _ in range(200)
    ]
    docs = make_documents(
        spark, enumerate([*EDGE_CASE_TEXTS, *texts, *[make_lines("hot")] * 100])
    )
    connection = duckdb.connect().register("documents", docs.toArrow())
    assert_same_rows(
        remove_repeated_lines(docs), connection.sql(sql.REMAINING_LINES).fetchall()
    )


def test_handles_document_with_many_lines_and_spans(spark):
    text = "\n".join(f"{number}\na\nb\nc" for number in range(40_000))
    docs = make_documents(spark, [(1, text)])
    expected = "\n".join(["0\na\nb\nc", *map(str, range(1, 40_000))])
    assert (
        remove_repeated_lines(docs).first().text
        == expected
        == without_repeated_lines(docs).first().text
    )


def test_preserves_other_columns_and_drops_fully_duplicated_documents(spark):
    docs = make_documents(
        spark,
        [
            (1, make_lines("abc")),
            (2, make_lines(" abc ")),
            (3, make_lines("abcd")),
            (4, None),
        ],
    )
    deduplicated_df = without_repeated_lines(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(collect_tuples(deduplicated_df)) == [
        (1, make_lines("abc"), *CONFLICTING_COLUMNS),
        (3, "d", *CONFLICTING_COLUMNS),
        (4, "", *CONFLICTING_COLUMNS),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []


def test_query_matches_sql(spark):
    expected = connect_duckdb(data_dir("sf0.01")).sql(sql.REMAINING_LINES).fetchall()
    assert any(row[3] for row in expected)
    assert_same_rows(queries.deduplicated_lines(spark, data_dir("sf0.01")), expected)
