"""Exact edit-distance similarity join that avoids an all-pairs comparison.

Each text is split into `max_edits + 1` segments. Any text within `max_edits` edits contains one of
those segments unchanged, near its original position (Li et al., "Pass-Join", 2011), which reduces
the search to an equi-join. Texts that share a very frequent segment, such as a common first name,
are matched on their deletion variants instead, which only near-duplicates share.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bevmart.operators.frames import filter_not_null, union_by_name
from bevmart.operators.joins import build_lookup
from bevmart.storage.scratch import materialize

# Ids that share a text are hashed into at most this many slices, which are paired independently.
ID_SLICES = 256


def find_similar_records(
    df: DataFrame, id_col: str, keys: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Return `id_a` < `id_b` and `edits` for each pair of distinct records with matching texts.

    Texts match if their `keys` are equal and they are identical or paired by `find_similar_texts`.
    Records with a null id, key or text never match. Ids are hashed into slices, so that the pairs
    for a very frequent text are generated across many tasks.
    """
    block = F.struct(*keys).alias("block")
    records = filter_not_null(df, id_col, text_col, *keys).select(
        id_col, block, text_col
    )
    records = records.toDF("id", "block", "text").distinct()
    records = materialize(
        records.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(ID_SLICES)))
    )

    duplicate_texts = records.groupBy("block", "text").count().where(F.col("count") > 1)
    exact_matches = duplicate_texts.select("block", "text", "text", F.lit(0))
    pairs = find_similar_texts(records, ["block"], "text", max_edits).union(
        exact_matches
    )

    slices = records.drop("id").distinct()
    keys_by_side = {side: ["block", f"text_{side}", f"slice_{side}"] for side in "ab"}
    for side, join_keys in keys_by_side.items():
        pairs = pairs.join(slices.toDF(*join_keys), ["block", f"text_{side}"])
    for side, join_keys in keys_by_side.items():
        pairs = _repartition_for_fanout(pairs, *join_keys).join(
            records.toDF(f"id_{side}", *join_keys), join_keys
        )

    # Exact matches appear as both (a, b) and (b, a); keep only one ordering.
    id_a, id_b = F.col("id_a"), F.col("id_b")
    pairs = pairs.where((id_a < id_b) | (id_a > id_b) & (F.col("edits") > 0))
    return pairs.select(
        F.least(id_a, id_b).alias("id_a"), F.greatest(id_a, id_b).alias("id_b"), "edits"
    )


def find_similar_texts(
    df: DataFrame, keys: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Find all pairs of distinct texts with equal `keys` and an edit distance up to `max_edits`.

    Returns the keys, `text_a` < `text_b`, and their Levenshtein distance as `edits`.
    """
    block = F.struct(*keys).alias("block")
    texts = materialize(df.select(block, F.col(text_col).alias("text")).distinct())
    index_positions = [(0, segment, 0) for segment in range(max_edits + 1)]
    segments = _segment_signatures(texts, index_positions, max_edits)
    probes = _segment_signatures(texts, _probe_positions(max_edits), max_edits)

    # A segment is hot when comparing a text with all texts that share the segment costs more than
    # generating its deletion variants.
    variant_count = F.pow(F.max(F.length("text")), max_edits) / F.factorial(
        F.lit(max_edits)
    )
    signature_flags = build_lookup(
        segments, "signature", (F.count("*") > variant_count).alias("crowded")
    )
    hot_signatures = materialize(signature_flags.where("crowded").select("signature"))
    if hot_signatures.isEmpty():
        candidates = _join_on_signature(segments, probes)
    else:
        cold_segments = segments.join(hot_signatures, "signature", "left_anti")
        hot_texts = (
            probes.join(hot_signatures, "signature", "left_semi")
            .drop("signature")
            .distinct()
        )
        variants = _deletion_variants(hot_texts, max_edits)
        candidates = union_by_name(
            [
                _join_on_signature(cold_segments, probes),
                _join_on_signature(variants, variants),
            ]
        )

    edits = F.levenshtein("text_a", "text_b", max_edits).alias("edits")
    scored_pairs = candidates.select("block.*", "text_a", "text_b", edits)
    return scored_pairs.where(F.col("edits") >= 0).distinct()


def _repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, with an explicit count so AQE won't coalesce the partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _probe_positions(max_edits: int) -> list[tuple[int, int, int]]:
    """List the (length difference, unchanged segment index, shift) combinations to probe."""
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment
    ]


def _segment_signatures(
    texts: DataFrame, positions: Sequence[tuple], max_edits: int
) -> DataFrame:
    """Return one row per text and position, with a `signature` hash of the substring there."""
    length_diff, segment, shift = (F.col("place")[index] for index in range(3))
    length = F.col("length") - length_diff
    start, end = (
        (length * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )
    substring = F.substring("text", start + shift + 1, end - start)
    return (
        texts.withColumn("length", F.length("text"))
        .withColumn(
            "place", F.explode(F.lit([list(position) for position in positions]))
        )
        .select(
            "block",
            "text",
            F.xxhash64("block", length, segment, substring).alias("signature"),
        )
    )


def _deletion_variants(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return a `signature` for every way of deleting up to `max_edits` characters from each text.

    Deletion positions are 1-based; position 0 deletes nothing.
    """
    variants = _repartition_for_fanout(texts, "block", "text").withColumns(
        {"variant": F.col("text"), "at": F.length("text") + 1}
    )
    for _ in range(max_edits):
        delete_position = F.explode(
            F.sequence(F.lit(0), F.greatest(F.col("at") - 1, F.lit(0)))
        )
        shortened = F.when(F.col("at") > 0, F.overlay("variant", F.lit(""), "at", 1))
        variants = variants.withColumn("at", delete_position)
        variants = variants.withColumn("variant", F.coalesce(shortened, "variant"))
    return variants.select(
        "block", "text", F.xxhash64("block", "variant").alias("signature")
    )


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.withColumnsRenamed({"text": "other", "block": "other_block"})
    # Texts of equal length match in both directions; keep only one ordering.
    left_sort_key, right_sort_key = (
        F.struct(F.length(name), name) for name in ("text", "other")
    )
    return (
        left.join(right, "signature")
        .where(
            (F.col("block") == F.col("other_block")) & (left_sort_key < right_sort_key)
        )
        .select(
            "block",
            F.least("text", "other").alias("text_a"),
            F.greatest("text", "other").alias("text_b"),
        )
    )
