"""From raw documents to token ids: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
return unmodified rows of `documents`. See the docstrings of each stage and its operator for how
nulls, duplicate rows, extra columns and empty tables are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.llm.decontamination import drop_contaminated
from bevmart.llm.mixing import mix_sources, word_count
from bevmart.llm.quality import drop_low_quality
from bevmart.llm.queries import read_benchmark, repeating_weights
from bevmart.llm.simhash import drop_near_duplicates
from bevmart.llm.token_store import write_token_store
from bevmart.operators.sizes import repartition_small_scan
from bevmart.session import create_session
from bevmart.storage.scratch import resolve_output_dir, workspace

TOKENIZER_FILE = "byte_bpe_50k.json"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outside their language's quality thresholds."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the lowest id, from each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that share a word 10-gram with a benchmark item; null texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir), n=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights; texts without words are dropped."""
    return mix_sources(docs, word_count(F.col("text")), repeating_weights).documents()


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row's token ids to a token store and read back their locations and checksums."""
    return write_token_store(
        docs, resolve_output_dir(spark, output), TOKENIZER_FILE
    ).checksums()


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_id_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and write the token store to `output`.

    Intermediate results are checkpointed as Parquet on shared storage, so losing an executor
    recomputes at most part of one stage. The checkpoints are deleted at the end.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with workspace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(
                "documents", stage(spark, repartition_small_scan(docs), sf_dir)
            )
        return final_stage(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents and benchmark")
    parser.add_argument("output", help="a new folder for the token store")
    options = parser.parse_args()
    stored = run(create_session(), options.corpus, options.output)
    stored.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
