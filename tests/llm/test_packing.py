import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from hexloom.llm import queries
from hexloom.llm.packing import CAPACITY, best_fit, pack, pack_documents
from tests.helpers import assert_same_rows, data_dir, collect_tuples
from tests.llm.corpus import make_documents, make_edge_case_rows, prose

ITEMS_SCHEMA = "doc_id bigint, n_tokens int, source string, cluster bigint"
CODES = st.none() | st.integers(0, 3) | st.integers(60, 70)


def validate_bins(rows: list, capacity: int, per_source: int = 1) -> dict[int, list]:
    bins = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.bin_offset, row.n_tokens)):
        bins[row.bin_id].append(row)
    for chunks in bins.values():
        *offsets, total_tokens = accumulate(
            (chunk.n_tokens for chunk in chunks), initial=0
        )
        assert [
            chunk.bin_offset for chunk in chunks
        ] == offsets and total_tokens <= capacity
        for column, limit in (("source", per_source), ("cluster", 1)):
            counts = Counter(
                chunk[column] for chunk in chunks if chunk[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return bins


@given(
    st.lists(st.tuples(st.integers(0, 10), CODES, CODES)), st.sampled_from([1, 2, None])
)
def test_best_fit_matches_brute_force(chunks, per_source):
    bins: list[list] = []
    for (size, source, cluster), assignment in zip(
        chunks, best_fit(chunks, 10, per_source), strict=True
    ):
        candidates = [
            (-sum(other[0] for other in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if sum(other[0] for other in bin_chunks) + size <= 10
            and (
                source is None
                or per_source is None
                or sum(other[1] == source for other in bin_chunks) < per_source
            )
            and (cluster is None or all(other[2] != cluster for other in bin_chunks))
        ]
        negated_offset, bin_id = min(candidates, default=(0, len(bins)))
        assert assignment == (bin_id, -negated_offset)
        bins += [[]] if bin_id == len(bins) else []
        bins[bin_id].append((size, source, cluster))


def test_skewed_input_is_balanced_across_shards_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.randrange(5, 90), f"s{n % 40 * (n % 3 > 0)}", n * (n % 3 != 1))
        for n in range(2000)
    ]
    items = make_documents(spark, rows + [(None, 30, None, None)] * 1000, ITEMS_SCHEMA)
    packed_rows = pack(items, 100, shard_chunks=300).collect()
    bins = validate_bins(packed_rows, 100)
    assert len(packed_rows) == 3000 and sum(
        row.n_tokens for row in packed_rows
    ) > 0.95 * 100 * len(bins)
    assert max(Counter(row.bin_id >> 32 for row in packed_rows).values()) < 400
    assert_same_rows(pack(items.repartition(7), 100, shard_chunks=300), packed_rows)


def test_splits_only_oversized_documents_and_treats_invalid_lengths_as_zero(spark):
    items = make_documents(
        spark,
        [(n, size, "s", None) for n, size in enumerate([25, 20, 10, 0, None, -4])],
        ITEMS_SCHEMA,
    )
    packed_rows = pack(items, 10, per_source=None).collect()
    assert len(validate_bins(packed_rows, 10, per_source=9)) == 6
    assert sorted(row[:4] for row in packed_rows) == [
        *[
            (0, 0, 0, 10),
            (0, 1, 10, 10),
            (0, 2, 20, 5),
            (1, 0, 0, 10),
            (1, 1, 10, 10),
            (2, 0, 0, 10),
        ],
        *[(3, 0, 0, 0), (4, 0, 0, 0), (5, 0, 0, 0)],
    ]


def test_packs_all_tokens_of_edge_case_documents(spark, byte_tokenizer):
    rows = make_edge_case_rows(20_000)
    packed_rows = pack_documents(
        make_documents(spark, rows).selectExpr("*", "NULL AS source"), byte_tokenizer
    ).collect()
    validate_bins(packed_rows, CAPACITY)
    assert Counter(row.doc_id for row in packed_rows if row.chunk == 0) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert sum(row.n_tokens for row in packed_rows) == sum(
        len(byte_tokenizer.library.encode(text or "")) for _, text in rows
    )


def test_near_duplicates_from_different_sources_never_share_a_bin(
    spark, byte_tokenizer, tmp_path
):
    rows_with_id = [
        (100 + n, f"{prose(50, 120)} ending{n}", f"named{n}") for n in range(6)
    ]
    rows_without_id = [
        (None, f"{prose(51, 120)} ending{n}", f"unnamed{n}") for n in range(6)
    ]
    rows = [
        *rows_with_id,
        *rows_without_id,
        *((*row, None) for row in make_edge_case_rows(2000)),
    ]
    docs = make_documents(spark, rows, "doc_id bigint, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_rows = queries.packed_sequences(spark, str(tmp_path)).collect()
    for duplicates in (rows_with_id, rows_without_id):
        sources = {source for *_, source in duplicates}
        assert len({row.bin_id for row in packed_rows if row.source in sources}) == len(
            duplicates
        )
    assert {row.cluster for row in packed_rows if row.doc_id in range(100, 106)} == {
        "100"
    }
    assert len(validate_bins(packed_rows, CAPACITY)) < len(
        rows_with_id + rows_without_id
    )
    assert Counter(row.doc_id for row in packed_rows if row.chunk == 0) == Counter(
        row[0] for row in rows
    )
    assert sum(row.n_tokens for row in packed_rows) == sum(
        len(byte_tokenizer.library.encode(row[1] or "")) for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert pack(make_documents(spark, [], ITEMS_SCHEMA)).collect() == []


def test_query_packs_all_tokens_with_high_bin_utilization(spark, byte_tokenizer):
    packed_rows = queries.packed_sequences(spark, data_dir("sf0.001")).collect()
    token_counts = Counter()
    for row in packed_rows:
        token_counts[row.doc_id] += row.n_tokens
    docs = collect_tuples(
        queries.read(spark, data_dir("sf0.001"), "documents").select("doc_id", "text")
    )
    assert token_counts == {
        doc_id: len(byte_tokenizer.library.encode(text)) for doc_id, text in docs
    }
    assert token_counts.total() > 0.97 * CAPACITY * len(
        validate_bins(packed_rows, CAPACITY)
    )
