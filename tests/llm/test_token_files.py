import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from hexloom.errors import InputError
from hexloom.llm import queries
from hexloom.llm.token_files import read_token_files, write_token_files
from tests.helpers import assert_same_rows, data_dir, collect_tuples
from tests.llm.corpus import make_documents, make_edge_case_rows


def encode_with_eos(tokenizer, text: str | None, end_id: int = 2) -> list[int]:
    return [*tokenizer.library.encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_are_stored_contiguously_in_memory_mappable_files(
    spark, word_tokenizer, tmp_path, end_id, dtype
):
    rows = make_edge_case_rows(30_000)
    write_token_files(
        make_documents(spark, rows), str(tmp_path), word_tokenizer, end_id, shards=5
    )
    stored_rows = sorted(
        collect_tuples(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )
    doc_ids, start_offsets, sequences = zip(*stored_rows)
    assert_same_rows(
        zip(doc_ids, sequences),
        [
            (doc_id, encode_with_eos(word_tokenizer, text, end_id))
            for doc_id, text in rows
        ],
    )
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]
    assert list(start_offsets) == [0, *accumulate(map(len, sequences[:-1]))]

    shards = pq.read_table(tmp_path / "manifest").sort_by("shard").to_pylist()
    assert len(shards) > 1 and {shard["dtype"] for shard in shards} == {dtype}
    tokens = np.concatenate(
        [
            np.memmap(tmp_path / f"{shard['name']}.tokens", dtype, "r")
            for shard in shards
        ]
    )
    offsets = [
        shard["base"]
        + np.memmap(tmp_path / f"{shard['name']}.offsets", "<u8", "r")[:-1]
        for shard in shards
    ]
    assert tokens.tolist() == sum(sequences, []) and np.concatenate(
        offsets
    ).tolist() == list(start_offsets)


def test_ignores_orphan_files_and_detects_corrupt_files(
    spark, word_tokenizer, tmp_path
):
    docs = make_documents(spark, [(1, "one two")])
    output_uri = tmp_path.as_uri()
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"left by a lost executor")
    write_token_files(docs, output_uri, word_tokenizer, 2)
    assert collect_tuples(read_token_files(spark, output_uri)) == [
        (1, 0, encode_with_eos(word_tokenizer, "one two"))
    ]
    with pytest.raises(InputError, match="won't replace"):
        write_token_files(docs, output_uri, word_tokenizer, 2)
    next(tmp_path.glob("*.offsets")).with_suffix(".tokens").write_bytes(b"\0\0")
    with pytest.raises(Exception, match="sizes that the manifest records"):
        read_token_files(spark, output_uri).collect()


def test_empty_input_returns_no_rows(spark, word_tokenizer, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path), word_tokenizer, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_checksums_match_reference_tokenizer(spark, word_tokenizer):
    expected, offset = [], 0
    for doc_id, text in sorted(
        collect_tuples(
            queries.read(spark, data_dir("sf0.001"), "documents").select(
                "doc_id", "text"
            )
        )
    ):
        token_ids = encode_with_eos(word_tokenizer, text)
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert_same_rows(
        queries.token_file_round_trip(spark, data_dir("sf0.001")), expected
    )
