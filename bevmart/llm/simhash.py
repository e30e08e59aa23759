"""Near-duplicate detection with 64-bit SimHash fingerprints.

Two fingerprints within Hamming distance d must match on at least one of d + 1 disjoint bit blocks.
Distinct fingerprints are therefore self-joined on their blocks to generate candidate pairs, whose
distance is then verified. See Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007).
Oversized buckets are split recursively in the same way, using the bits that still vary within the
bucket. This bounds the number of comparisons per fingerprint in each bucket without missing pairs.
"""

from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bevmart.llm.arrays import expand_ranges
from bevmart.llm.batches import Strings, make_text_udf
from bevmart.llm.rows import checkpoint_and_cleanup, document_key, let, pack_columns
from bevmart.operators.components import connected_components
from bevmart.operators.joins import build_lookup

HASH_SEED = 42

# Buckets up to this size are self-joined directly; larger ones are split first.
MAX_BUCKET_SIZE = 1_000

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle, including
    duplicates, is joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set
    in more than half of the hashes. A text with fewer than `shingle_words` words forms a single
    shingle. A text that is null or has no words has fingerprint 0.
    """

    def compute_fingerprints(texts: Strings) -> dict[str, np.ndarray]:
        words = texts.lower().words()
        first_word = words.bounds[:-1]
        stop_word = words.bounds[1:]
        shingle_counts = np.maximum(
            stop_word - first_word - shingle_words + 1, stop_word > first_word
        )
        text_ids, word_indices = expand_ranges(first_word, first_word + shingle_counts)
        spaced_words = words.spaced()
        ends = (
            spaced_words.bounds[
                np.minimum(word_indices + shingle_words, stop_word[text_ids])
            ]
            - 1
        )
        data = spaced_words.data.tobytes()
        digest = xxhash.xxh64_intdigest
        byte_ranges = zip(
            memoryview(spaced_words.bounds[word_indices]), memoryview(ends)
        )
        hashes = np.fromiter(
            (digest(data[a:b], HASH_SEED) for a, b in byte_ranges),
            "<u8",
            len(word_indices),
        )

        fingerprints = np.zeros((len(texts), 8), np.uint8)
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            counts = np.bincount(
                text_ids << 8 | byte_values, minlength=256 * len(texts)
            ).reshape(-1, 256)
            is_set = 2 * (counts @ _BYTE_TO_BITS) > shingle_counts[:, None]
            fingerprints[:, byte_index] = np.packbits(is_set, bitorder="little")
        return {"fingerprint": fingerprints.view("<i8").ravel()}

    return make_text_udf(compute_fingerprints, "fingerprint long", slice_bytes=2**17)(
        text
    )["fingerprint"]


def find_similar_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return unique `fingerprint` pairs (`low` < `high`) within Hamming distance `max_distance`."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    pending_df = fingerprints_df.select("fingerprint").distinct()
    pending_df = pending_df.withColumns(
        {
            "bucket": F.lit(0),
            "passed": F.array().cast("array<long>"),
            "blocks": F.lit(_initial_block_masks(max_distance + 1)).cast("array<long>"),
        }
    )
    # If at most `max_distance` bits vary in a bucket, all pairs match and splitting would not help.
    needs_split = (F.col("members") > max_bucket_size) & (
        F.bit_count("varying") > max_distance
    )
    pair_dfs = []
    while True:
        entries_df = checkpoint_and_cleanup(_entries(pending_df))
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        buckets_df = entries_df.groupBy("bucket").agg(
            F.count("*").alias("members"), varying_bits.alias("varying")
        )
        buckets_df = checkpoint_and_cleanup(buckets_df.where(F.col("members") > 1))
        joinable_df = entries_df.join(
            buckets_df.where(~needs_split), "bucket", "left_semi"
        )
        pair_dfs.append(_verify_candidate_pairs(joinable_df, max_distance))
        if buckets_df.where(needs_split).count() == 0:
            return reduce(DataFrame.unionByName, pair_dfs)
        block_masks = _split_mask(F.col("varying"), max_distance + 1).alias("blocks")
        pending_df = entries_df.join(
            buckets_df.where(needs_split).select("bucket", block_masks), "bucket"
        )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return only `doc_id`, `fingerprint` and `component_id`, with one row per input row.

    `component_id` is the minimum id in the document's connected component of similar fingerprints.
    It is null only if all ids in the component are null. Texts without words get no special
    handling. Rows with duplicate ids are grouped independently, each by its own text. Only ids and
    fingerprints are shuffled.
    """
    fingerprints_df = _fingerprint_documents(docs, shingle_words)
    min_ids_df = _min_per_group(fingerprints_df, F.col("doc_id"), max_distance)
    return fingerprints_df.join(min_ids_df, "fingerprint").select(
        "doc_id", "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by `near_duplicate_groups`.

    The row with the lowest id is kept, nulls last. Ties are broken by text hash, then by row hash.
    """
    key_columns = document_key()
    sort_key = F.struct(F.isnull("doc_id"), *key_columns)
    kept_keys_df = _min_per_group(
        _fingerprint_documents(docs, shingle_words), sort_key, max_distance
    ).select("least.*")
    # Spark keeps only the first row per key before the shuffle, so duplicates cannot cause skew.
    dedup_window = Window.partitionBy(*key_columns).orderBy(
        F.xxhash64(F.col("doc").cast("string"))
    )
    ranked_df = pack_columns(docs, **key_columns).withColumn(
        "repeat", F.row_number().over(dedup_window)
    )
    return (
        ranked_df.where(F.col("repeat") == 1)
        .join(kept_keys_df, list(key_columns), "left_semi")
        .select("doc.*")
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    columns = {**document_key(), "fingerprint": simhash(F.col("text"), shingle_words)}
    return checkpoint_and_cleanup(
        docs.select("doc_id", "text").withColumns(columns).drop("text")
    )


def _min_per_group(
    fingerprints_df: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to `least`, the minimum `value` in its connected component."""
    nodes_df = checkpoint_and_cleanup(
        fingerprints_df.groupBy("fingerprint").agg(F.min(value).alias("own"))
    )
    components_df = connected_components(
        find_similar_fingerprints(nodes_df, max_distance)
    )
    labeled_df = nodes_df.join(
        components_df, nodes_df["fingerprint"] == components_df["node"], "left"
    )
    labeled_df = labeled_df.select(
        "fingerprint", "own", F.coalesce("root", "fingerprint").alias("root")
    )
    component_min_df = build_lookup(labeled_df, "root", F.min("own").alias("least"))
    return labeled_df.join(component_min_df, "root").select("fingerprint", "least")


def _initial_block_masks(num_blocks: int) -> list[int]:
    masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_mask(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of `mask` round-robin across `num_blocks` masks."""

    def build_mask(bits: Column, block_index: int) -> Column:
        block_bits = F.filter(bits, lambda _, i: i % num_blocks == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    all_bits = F.lit(_initial_block_masks(64)).cast("array<long>")
    bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(mask) != 0)
    return let(
        bits, lambda bits: F.array(*(build_mask(bits, i) for i in range(num_blocks)))
    )


def _entries(df: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per block, tracking earlier block masks in `passed`."""
    exploded_df = df.select("*", F.posexplode("blocks").alias("place", "block"))
    block_bits = F.col("fingerprint").bitwiseAND(F.col("block"))
    return exploded_df.select(
        "fingerprint",
        F.xxhash64("bucket", "block", block_bits).alias("bucket"),
        F.concat("passed", F.slice("blocks", 1, F.col("place"))).alias("passed"),
    )


def _verify_candidate_pairs(entries_df: DataFrame, max_distance: int) -> DataFrame:
    """Self-join each bucket and keep the pairs within `max_distance`.

    Pairs that also match on an earlier block are skipped, since that block's bucket emits them.
    """
    # Deriving a new join key forces a separate shuffle after oversized buckets are filtered out.
    join_key = F.bitwise_not("bucket").alias("bucket")
    left_df = entries_df.select(join_key, F.col("fingerprint").alias("low"), "passed")
    right_df = entries_df.select(join_key, F.col("fingerprint").alias("high"))
    differing_bits = F.col("low").bitwiseXOR(F.col("high"))
    return (
        left_df.join(right_df, "bucket")
        .where(
            (F.col("low") < F.col("high"))
            & (F.bit_count(differing_bits) <= max_distance)
        )
        .where(F.forall("passed", lambda block: block.bitwiseAND(differing_bits) != 0))
        .select("low", "high")
    )
