"""Test that token IDs read from a store exactly match the tokenizer's output for the full texts."""

import hashlib
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from bevmart.llm import vocabularies
from bevmart.llm.batches import Strings
from bevmart.llm.token_store import TokenStore, write_token_store
from bevmart.llm.vocabularies import TextEncoder, WordCache, resolve_vocabulary_file
from tests.llm.support import create_docs_df, make_edge_case_rows, generate_text
from tests.support import to_multiset

BYTE_BPE_FILE = "byte_bpe_50k.json"
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0  　aé日の1.'", "  ", "'s", "the", "<|endoftext|>"]


def load_reference_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(resolve_vocabulary_file(name)))


@pytest.fixture(scope="module")
def encoders():
    return TextEncoder(
        resolve_vocabulary_file(BYTE_BPE_FILE).read_text("utf-8")
    ), load_reference_tokenizer(BYTE_BPE_FILE)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_chunked_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(Strings.of(pa.array(texts)))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def test_word_cache_handles_slot_collisions_and_overflow(monkeypatch):
    monkeypatch.setattr(vocabularies, "MEMO_SLOTS", 4)
    monkeypatch.setattr(vocabularies, "MEMO_BYTES", 2_000)
    cache = WordCache(lambda words: pa.array([word[::-1] for word in words.decoded()]))
    for seed in range(20):
        words = generate_text(seed % 3, 30).split()
        assert cache(Strings.of(pa.array(words))).to_pylist() == [
            word[::-1] for word in words
        ]


@pytest.mark.parametrize(
    ("name", "end_id"), [(BYTE_BPE_FILE, 0), ("word_bpe_49k.json", 70_000)]
)
def test_round_trip_on_edge_cases(spark, many_partitions, tmp_path, name, end_id):
    rows = make_edge_case_rows(*(generate_text(n, 30) for n in range(50)))
    tokenizer = load_reference_tokenizer(name)
    store = write_token_store(
        create_docs_df(spark, rows), str(tmp_path / "a store"), name, end_id
    )
    stored_rows = store.read().orderBy("start").collect()
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, tuple(row.ids)) for row in stored_rows
    ) == to_multiset(expected)
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows),
    ][:-1]
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == sorted(doc_ids[:-2]) + [None, None]
    assert len(store.manifest["shards"]) > 1
    checksums = [
        (*row[:3], zlib.crc32(np.array(row.ids, "<u4"))) for row in stored_rows
    ]
    assert to_multiset(store.checksums()) == to_multiset(checksums)


def test_random_access_needs_only_index_and_dictionary(spark, tmp_path):
    rows = [(n, generate_text(n, 25)) for n in range(1_500)]
    store = write_token_store(create_docs_df(spark, rows), str(tmp_path), BYTE_BPE_FILE)
    dictionary = next(tmp_path.glob("*.dictionary")).read_bytes()
    assert hashlib.sha256(dictionary).hexdigest() == store.manifest["dictionary_sha256"]
    entry = store.index().where("doc_id = 77").first()
    compressed = (tmp_path / entry.file).read_bytes()[entry.offset :][: entry.length]
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    decompressed = decompressor.decompress(compressed)
    assert np.frombuffer(decompressed, "<u2").tolist() == load_reference_tokenizer(
        BYTE_BPE_FILE
    ).encode(rows[77][1]).ids + [0]
    assert len(compressed) < 0.8 * len(zstandard.compress(decompressed))
    assert sorted(
        row.doc_id for row in store.read(F.col("doc_id").isin(3, 5)).collect()
    ) == [3, 5]


def test_store_rejects_overwrite_and_detects_dictionary_mismatch(spark, tmp_path):
    docs = create_docs_df(spark, [(1, "some text")])
    write_token_store(docs, str(tmp_path), BYTE_BPE_FILE)
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), BYTE_BPE_FILE)
    (tmp_path / "shard-000000-of-a-lost-attempt.zst").write_bytes(b"half a frame")
    assert TokenStore(spark, str(tmp_path)).read().count() == 1
    next(tmp_path.glob("*.dictionary")).write_bytes(b"something else")
    with pytest.raises(PythonException, match="dictionary"):
        TokenStore(spark, str(tmp_path)).read().collect()
