"""Test that every operator handles empty tables, all-null rows and column name collisions."""

import pytest
from pyspark.sql import functions as F

from bevmart.llm.decontamination import find_contamination
from bevmart.llm.language_id import identify_languages, train_language_model
from bevmart.llm.mixing import mix_sources, word_count
from bevmart.llm.quality import apply_quality_rules, compute_quality_metrics
from bevmart.llm.queries import repeating_weights
from bevmart.llm.secret_scan import find_secrets
from bevmart.llm.sharding import assign_shards
from bevmart.llm.simhash import near_duplicate_groups
from bevmart.llm.substring_dedup import remove_repeated_substrings
from bevmart.llm.token_counts import WordPieces, count_tokens
from bevmart.llm.token_store import write_token_store
from bevmart.storage.scratch import resolve_output_dir
from tests.llm.support import (
    CLASHING_NAMES,
    create_docs_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_tuples

OPERATORS = {
    "token_counts": lambda docs: count_tokens(docs, WordPieces.marked(["th", "##e"])),
    "language_id": lambda docs: identify_languages(docs, train_language_model(docs)),
    "quality": lambda docs: apply_quality_rules(compute_quality_metrics(docs)),
    "token_store": lambda docs: write_token_store(
        docs, resolve_output_dir(docs.sparkSession, None), "byte_bpe_50k.json"
    ).checksums(),
    "substring_dedup": remove_repeated_substrings,
    "simhash": near_duplicate_groups,
    "mixing": lambda docs: mix_sources(
        docs, word_count(F.col("text")), repeating_weights
    ).taken(),
    "decontamination": lambda docs: find_contamination(
        docs,
        with_clashing_columns(
            create_docs_df(
                docs.sparkSession, [(1, generate_text(1, 12))], key="item_id"
            )
        ),
    ),
    "sharding": lambda docs: assign_shards(docs, 4),
    "secret_scan": find_secrets,
}


@pytest.fixture(params=OPERATORS)
def operator(request):
    return OPERATORS[request.param]


@pytest.mark.parametrize("count", [0, 2])
def test_handles_empty_input_and_all_null_rows(spark, operator, count):
    docs = create_docs_df(spark, [(None, None, None, None)] * count, "lang", "source")
    assert len(operator(docs).collect()) == count


def test_handles_column_name_collisions_and_invalid_utf8(spark, operator):
    rows = [
        (n, generate_text(n % 2, 90, lang), lang, "web")
        for n, lang in enumerate(["fr", "en", "fr"])
    ]
    # Append a synthetic byte that is not valid UTF-8.
    invalid_text = F.concat("text", F.lit(b" \xff").cast("string"))
    docs = create_docs_df(spark, rows, "lang", "source").withColumn(
        "text", invalid_text
    )

    def to_binary_table(df):
        columns = (
            F.col(f"`{name}`").cast("string").cast("binary") for name in df.columns
        )
        return df.select(*columns).toDF(*df.columns).toArrow()

    baseline = to_binary_table(operator(docs))
    with_collisions = to_binary_table(operator(with_clashing_columns(docs)))
    assert to_multiset(
        collect_tuples(with_collisions.select(baseline.column_names))
    ) == to_multiset(collect_tuples(baseline))
    if "text" in baseline.column_names:
        for name in set(CLASHING_NAMES) - set(baseline.column_names):
            assert with_collisions[name].to_pylist() == [b"mine"] * len(rows)


def test_handles_long_text_without_whitespace(spark, operator):
    docs = create_docs_df(
        spark,
        [(1, "ab" * 500_000, "en", "web"), (2, "é", "fr", "web")],
        "lang",
        "source",
    )
    assert len(operator(docs).collect()) == 2


@pytest.mark.parametrize(
    "name", ["quality", "substring_dedup", "simhash", "mixing", "sharding"]
)
def test_result_is_unchanged_after_losing_shuffle_output_and_cache(spark, sample, name):
    result = OPERATORS[name](spark.read.parquet(f"{sample}/documents.parquet"))
    expected = to_multiset(map(str, result.collect()))
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert to_multiset(map(str, result.collect())) == expected
