"""Test the per-document reports through the CLI, on a corpus small enough to check by hand."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from bevmart.llm.__main__ import main
from tests.llm.support import table

# Fake credential, for testing only.
SECRET = "é token=" + "0" * 32

ROWS = [(7, "Hello world", "en", "b"), (8, None, None, None), (9, SECRET, "en", "a")]
BENCHMARK_ITEMS = [(10, "HELLO"), (9, "hello, world")]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(*ids: int) -> int:
    return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


# Expected schema prefix and leading rows (ordered by doc_id) for each job.
EXPECTED = {
    "word_piece_counts": (
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
        [(7, 2, 2, 0), (8, 0, 0, 0)],
    ),
    "language_predictions": (
        "doc_id bigint, held_out boolean, lang_pred string, score double",
        [(7, False, "en", 1.0), (8, zlib.crc32(b"8") % 3 == 1, "und", 0.0)],
    ),
    "quality_verdicts": (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean",
        [(7, 2, 10, 0, 0, 0, True, False), (8, 0, 0, 0, 0, 0, True, False)],
    ),
    "stored_token_checksums": (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
        [(7, 0, 3, crc32(15496, 995, 0)), (8, 3, 1, crc32(0))],
    ),
    "repeated_substring_report": (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        [
            (7, 11, 0, 0, sha256("Hello world")),
            (8, 0, 0, 0, sha256("")),
            (9, 41, 32, 1, sha256("é token=")),
        ],
    ),
    "simhash_components": (
        "doc_id bigint, fingerprint string, component_id bigint",
        [],
    ),
    "source_mix": (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
        [(7, 2, 2, 2.0, 2), (8, 0, 0, 0.0, 0), (9, 2, 2, 4.0, 4)],
    ),
    "contamination_report": (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string,"
        " contaminated boolean",
        [(7, 2, 2, 2, sha256("10,9"), True), (8, 0, 0, 0, sha256(""), False)],
    ),
    "shard_assignments": (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint,"
        " grown_shard int",
        [(7, 19, zlib.crc32(b"Hello world"), "key"), (8, 8, 0, "key")],
    ),
    "secret_report": (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string,"
        " spans string",
        [
            (7, 0, 0, 0, sha256(""), ""),
            (8, 0, 0, 0, sha256(""), ""),
            (9, 1, 0, 1, sha256("assign:2:40,hex:8:40"), "assign:2:40,hex:8:40"),
        ],
    ),
}


@pytest.mark.parametrize("job", EXPECTED)
def test_report_has_expected_schema_and_rows(spark, tmp_path, job):
    pq.write_table(table(ROWS, "lang", "source"), tmp_path / "documents.parquet")
    pq.write_table(
        table(BENCHMARK_ITEMS, key="item_id"), tmp_path / "benchmark.parquet"
    )
    options = {
        "stored_token_checksums": [f"--output={tmp_path}/store"],
        "repeated_substring_report": ["--min-bytes=20"],
    }
    main([job, str(tmp_path), f"--save={tmp_path}/result", *options.get(job, [])])

    result, (schema_prefix, expected_rows) = (
        spark.read.parquet(f"{tmp_path}/result"),
        EXPECTED[job],
    )
    assert ", ".join(map(" ".join, result.dtypes)).startswith(schema_prefix)
    actual_rows = sorted(result.collect())
    assert len(actual_rows) == len(ROWS)
    assert [
        row[: len(expected)] for row, expected in zip(actual_rows, expected_rows)
    ] == expected_rows
