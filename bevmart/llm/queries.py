"""Queries that run each operator on a corpus with default settings, returning one row per document.

The corpus directory contains `documents.parquet` (doc_id, text, lang, source) and, for
decontamination, `benchmark.parquet` (item_id, text). Results contain counts and digests instead of
texts, so that two runs or two versions of a corpus can be compared cheaply.
"""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.llm.decontamination import find_contamination
from bevmart.llm.language_id import identify_languages, train_language_model
from bevmart.llm.mixing import mix_sources, word_count
from bevmart.llm.quality import (
    BASE_COUNT_COLUMNS,
    apply_quality_rules,
    compute_quality_metrics,
)
from bevmart.llm.rows import text_bytes
from bevmart.llm.secret_scan import BASE_SECRET_KINDS, find_secrets
from bevmart.llm.sharding import assign_shards, shard_for_key
from bevmart.llm.simhash import near_duplicate_groups
from bevmart.llm.substring_dedup import remove_repeated_substrings
from bevmart.llm.token_counts import WordPieces, count_tokens
from bevmart.llm.token_store import write_token_store
from bevmart.operators.frames import move_to_front
from bevmart.operators.sizes import repartition_small_scan
from bevmart.storage.scratch import resolve_output_dir


def read_documents(spark: SparkSession, corpus: str, *columns: str) -> DataFrame:
    """Read `doc_id`, `text` and any additional `columns` from the corpus documents."""
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    return repartition_small_scan(docs.select("doc_id", "text", *columns))


def read_benchmark(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return spark.read.parquet(f"{corpus}/benchmark.parquet")


def repeating_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 3, 1, 2."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


def word_piece_counts(
    spark: SparkSession, corpus: str, vocabulary: str = "byte_bpe_multi_50k.tiktoken"
) -> DataFrame:
    """Count the words, greedy word pieces and unknown words in each document."""
    return count_tokens(
        read_documents(spark, corpus), WordPieces.load(vocabulary)
    ).drop("text")


def language_predictions(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training.

    A document is held out if the CRC-32 of its ID, cast to a string, equals 1 modulo 3.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    docs = read_documents(spark, corpus, "lang").withColumn("held_out", held_out)
    model = train_language_model(docs.where(~F.col("held_out")))
    predictions = identify_languages(docs.drop("lang"), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family_pred")


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's text statistics, tokenizer fertility and quality filter result."""
    flagged_df = apply_quality_rules(
        compute_quality_metrics(read_documents(spark, corpus, "lang")).drop("text")
    )
    results = flagged_df.drop("lang", "min_hashes")
    return move_to_front(
        results, ["doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept"]
    )


def stored_token_checksums(
    spark: SparkSession,
    corpus: str,
    output: str | None = None,
    tokenizer: str = "byte_bpe_50k.json",
) -> DataFrame:
    """Write the corpus to a token store and read back each document's location and checksum."""
    docs = read_documents(spark, corpus)
    return write_token_store(
        docs, resolve_output_dir(spark, output), tokenizer
    ).checksums()


def repeated_substring_report(
    spark: SparkSession, corpus: str, min_bytes: int = 400
) -> DataFrame:
    """Report each document's bytes in long repeated substrings and a hash of the remaining text.

    `n_bytes` is the length before removal. `has_repeats` flags documents with any bytes removed.
    """
    deduped_df = remove_repeated_substrings(read_documents(spark, corpus), min_bytes)
    n_bytes = F.length(text_bytes()).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _array_size(F.col("removed_spans")).alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.size("removed_spans") > 0).alias("has_repeats"),
    )


def simhash_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, corpus))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the number of words sampled from each document in a mix 1.5 times the corpus size."""
    docs = read_documents(spark, corpus, "source")
    sizes_df = docs.withColumn("size", word_count(F.col("text"))).drop("text")
    mix = mix_sources(sizes_df, F.col("size"), repeating_weights)
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def contamination_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark passages, and which items match."""
    contamination_df = find_contamination(
        read_documents(spark, corpus), read_benchmark(spark, corpus)
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_assignments(spark: SparkSession, corpus: str, shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added.

    `size` is the byte size of the text plus the ID. `law` is the sharding strategy and is always
    `key`, meaning the shard depends only on the ID.
    """
    records = read_documents(spark, corpus).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 8).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(F.col("doc_id"), shards + 1)
    return assign_shards(records, shards).withColumn("grown_shard", shard_after_resize)


def secret_report(spark: SparkSession, corpus: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a hash for known formats."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_documents(spark, corpus)).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")
