"""Test that sequence packing preserves the tokenizer's exact token IDs."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from tokenizers import Tokenizer

from downrange.llm.packing import pack_documents, write_buckets
from downrange.llm.queries import packed_sequences
from downrange.llm.tokens import Encoder, default_tokenizer_file
from tests.llm.corpora import documents, edge_case_rows
from tests.support.compare import assert_same_rows

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\u00a0\u0301~'sΣİ9.#|é🚀",
    "Word",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("downrange.llm.tokens._MOST_KNOWN_WORDS", 200)
    tokenizer_json = (
        default_tokenizer_file().with_name(name).read_text(encoding="utf-8")
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @search(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(["cut", *texts])[1:])
        ] == expected

    assert_token_ids_match()


def test_each_token_is_in_exactly_one_power_of_two_chunk(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(default_tokenizer_file()))
    expected = []
    for doc_id, text in edge_case_rows():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        start = 0
        while start < len(ids):
            length = min(2048, 2 ** ((len(ids) - start).bit_length() - 1))
            expected.append(
                (doc_id, start, length, len(ids), ids[start : start + length])
            )
            start += length

    write_buckets(
        pack_documents(documents(spark, edge_case_rows())), str(tmp_path / "packed")
    )
    rows = spark.read.parquet(str(tmp_path / "packed")).collect()
    actual = [
        (
            r.doc_id,
            r.start,
            r.length,
            r.doc_tokens,
            np.frombuffer(r.token_ids, "<u4").tolist(),
        )
        for r in rows
    ]
    assert_same_rows(actual, expected)
    assert all(
        (row.offset, row.ids_crc32) == (0, zlib.crc32(row.token_ids)) for row in rows
    )
    assert (tmp_path / "packed/length=2048").is_dir()

    lengths = {row.sequence_id: row.length for row in rows}
    assert [length for _, length in sorted(lengths.items())] == sorted(
        row.length for row in rows
    )


def test_sequence_ids_do_not_depend_on_partitions(spark, sample_data, settings):
    runs = {}
    for num_partitions in (2, 7):
        settings({"spark.sql.shuffle.partitions": num_partitions})
        runs[num_partitions] = packed_sequences(
            spark, str(sample_data / "sf0.001")
        ).collect()
    assert_same_rows(*runs.values())


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), max_length=1000)
