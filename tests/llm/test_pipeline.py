"""Test each pipeline stage's output, and that the token store matches the last filter's output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from bevmart.llm.token_store import TokenStore
from bevmart.llm.vocabularies import resolve_vocabulary_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset

BENCHMARK_ITEM = generate_text("item", 25)
CLEAN_ROWS = [(n, generate_text(n, 150), "en", "abc"[n % 3]) for n in range(30)]
CLEAN_ROWS += [
    (None, generate_text("no id", 150), None, None),
    (30, generate_text("long", 3_000), "en", "a"),
]
CONTAMINATED_ROWS = [(40, f"{generate_text(40, 120)} {BENCHMARK_ITEM}", "en", "a")]
DUPLICATE_ROWS = [
    (50, CLEAN_ROWS[1][1], "en", "c"),
    (51, CLEAN_ROWS[2][1].replace("\n", " "), "en", "a"),
    CLEAN_ROWS[3],
]
LOW_QUALITY_ROWS = [
    (60 + n, text, "en", "b")
    for n, text in enumerate([*EDGE_CASE_TEXTS, "buy it now " * 40])
]


def write_corpus(corpus_dir, rows) -> str:
    pq.write_table(table(rows, "lang", "source"), corpus_dir / "documents.parquet")
    pq.write_table(
        table([(1, BENCHMARK_ITEM), (None, None)], key="item_id"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_individual_stages_and_end_to_end_run(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, LOW_QUALITY_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS + CLEAN_ROWS
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        stage_outputs.append(to_multiset(docs))
    assert stage_outputs[:3] == [
        to_multiset(DUPLICATE_ROWS + CONTAMINATED_ROWS + CLEAN_ROWS),
        to_multiset(CONTAMINATED_ROWS + CLEAN_ROWS),
        to_multiset(CLEAN_ROWS),
    ]
    assert (
        set(stage_outputs[3]) <= set(CLEAN_ROWS) and max(stage_outputs[3].values()) == 2
    )

    result = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/store")
    assert result.count() == stage_outputs[3].total()
    tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_vocabulary_file(corpus_pipeline.TOKENIZER_FILE))
    )
    stored_rows = TokenStore(spark, f"{corpus_dir}/store").read().collect()
    decoded = Counter(
        (row.doc_id, tokenizer.decode(row.ids[:-1])) for row in stored_rows
    )
    assert decoded == Counter(row[:2] for row in stage_outputs[3].elements())


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filters_preserve_schema_and_values_with_edge_cases_and_column_collisions(
    spark, tmp_path, name
):
    corpus_dir = write_corpus(
        tmp_path, LOW_QUALITY_ROWS + CLEAN_ROWS + [(None, None, None, None)] * 2
    )
    docs = with_clashing_columns(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert result.dtypes == docs.dtypes
    assert set() < set(to_multiset(result)) <= set(to_multiset(docs))


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
