"""Exact substring deduplication using suffix arrays over partitions of the corpus.

A single suffix array over the whole corpus would have to fit on one machine. Instead, the corpus is
partitioned so that identical windows always end up in the same partition:

1. Each window of `min_bytes` gets an anchor (minimizer): the minimum hash of its fixed-length
   substrings. Identical windows have the same anchor. Consecutive windows with the same anchor form
   a segment.
2. Only anchors are shuffled. A segment whose anchor occurs nowhere else cannot contain a repeat.
3. The remaining segments are fetched and partitioned by anchor. Each task builds suffix arrays over
   blocks of segments. Adjacent suffixes with a common prefix of at least `min_bytes` are repeats.
4. An anchor with too many segments for one block is skewed (the `crowded` column). Its identical
   segments are counted instead of suffix-sorted, and the distinct ones are split again using longer
   anchors, up to the full window length.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bevmart.llm.arrays import (
    range_coverage_mask,
    expand_ranges,
    is_run_start,
    offsets_to_group_ids,
    runs,
    sliding_reduce,
    window_hashes,
)
from bevmart.llm.batches import Strings, make_text_udf, slices, build_struct_lists
from bevmart.llm.rows import (
    SPANS_TYPE,
    checkpoint_and_cleanup,
    document_key,
    let,
    pack_columns,
    unpack_columns,
    remove_spans,
)
from bevmart.llm.suffix_array import build_lcp_array, build_suffix_array
from bevmart.operators.joins import build_lookup

# Target and maximum block sizes. A block grows past the target if one anchor's segments need it.
BLOCK_BYTES = 2**18
MAX_BLOCK_BYTES = 3 * 2**20

# Longer texts are split into chunks of this size before anchors are computed.
PIECE_BYTES = 2**18

# `reach` is the maximum number of windows per segment. It starts at `_FIRST_REACH * min_bytes` and
# is divided by `_NARROWING` on each further split.
_FIRST_REACH, _NARROWING = 0.8, 8

_KEY_COLUMNS = ["key_id", "key_text"]
_CUTS_SCHEMA = "cuts array<struct<start:int,length:int,anchor:bigint,recurs:boolean>>"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, max_block_bytes: int = MAX_BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    All occurrences are removed, whether in other rows, in duplicate rows or within the same text,
    including overlapping ones. Matches never span texts and are computed on the original input.

    Adds three columns:

    - `removed_spans`: the maximal removed ranges, as end-exclusive UTF-8 byte offsets.
    - `kept_bytes`: the remaining bytes.
    - `kept_text`: the remaining text, with U+FFFD for any character split by a span.

    Null text yields no spans and empty output. The result does not depend on `max_block_bytes`.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte")
    repeats_df = _find_repeats(
        docs, min_bytes, max(max_block_bytes // (2 * min_bytes), 1)
    )
    spans_df = build_lookup(
        repeats_df,
        _KEY_COLUMNS,
        _merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans"),
    )
    joined_df = pack_columns(docs, **document_key()).join(
        spans_df, _KEY_COLUMNS, "left"
    )
    content = F.coalesce("doc.text", F.lit("")).cast("binary")
    kept_bytes = F.when(F.isnull("spans"), content).otherwise(
        remove_spans(content, F.col("spans"))
    )
    return unpack_columns(
        joined_df.withColumn("kept", kept_bytes),
        removed_spans=F.coalesce("spans", F.array().cast(SPANS_TYPE)),
        kept_bytes=F.col("kept"),
        kept_text=F.make_valid_utf8(F.col("kept").cast("string")),
    )


def _find_repeats(docs: DataFrame, min_bytes: int, skew_threshold: int) -> DataFrame:
    """Return possibly overlapping (`start`, `end`) spans covering all repeats in each document."""
    texts = docs.select("doc_id", "text").where(F.octet_length("text") >= min_bytes)
    texts = texts.withColumns(document_key())
    texts = texts.select(*_KEY_COLUMNS, F.col("text").cast("binary").alias("data"))
    reach = max(int(min_bytes * _FIRST_REACH), 1)
    candidates_df = checkpoint_and_cleanup(
        _split_into_segments(_pieces(texts, min_bytes), min_bytes, reach).drop("data")
    )
    segments_df = checkpoint_and_cleanup(
        _attach_segment_bytes(
            texts, _filter_shared_anchors(candidates_df, skew_threshold)
        )
    )

    unskewed_dfs = [segments_df.where(~F.col("crowded"))]
    duplicate_span_dfs = []
    while (skewed_df := segments_df.where("crowded")).count():
        first_location = F.min(F.struct(*_KEY_COLUMNS, "start", "length")).alias(
            "place"
        )
        distinct_df = skewed_df.groupBy("anchor", "data").agg(
            first_location, F.count("*").alias("copies")
        )
        distinct_df = checkpoint_and_cleanup(
            distinct_df.select("place.*", "anchor", "data", "copies")
        )
        duplicates_df = skewed_df.join(
            distinct_df.where(F.col("copies") > 1), ["anchor", "data"], "left_semi"
        )
        duplicate_span_dfs.append(
            duplicates_df.select(
                *_KEY_COLUMNS, "start", (F.col("start") + F.col("length"))
            )
        )
        if reach == 1:
            break
        reach = max(reach // _NARROWING, 1)
        candidates_df = checkpoint_and_cleanup(
            _split_into_segments(distinct_df, min_bytes, reach)
        )
        segments_df = checkpoint_and_cleanup(
            _filter_shared_anchors(candidates_df, skew_threshold)
        )
        unskewed_dfs.append(segments_df.where(~F.col("crowded")))
    suffix_spans_df = _find_repeats_in_segments(
        reduce(DataFrame.unionByName, unskewed_dfs), min_bytes
    )
    return reduce(DataFrame.union, duplicate_span_dfs, suffix_spans_df)


def _pieces(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into bounded chunks that overlap so each window falls in exactly one chunk."""

    def split_into_chunks(data: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            chunk_bytes = F.substring(data, start + 1, PIECE_BYTES + min_bytes - 1)
            return F.struct(start.alias("start"), chunk_bytes.alias("data"))

        starts = F.sequence(F.lit(0), F.length(data) - min_bytes, F.lit(PIECE_BYTES))
        return F.transform(starts, build_chunk)

    return texts.select(*_KEY_COLUMNS, F.inline(let(F.col("data"), split_into_chunks)))


def _split_into_segments(chunks_df: DataFrame, min_bytes: int, reach: int) -> DataFrame:
    """Split each chunk's `data` into segments, keeping `start` relative to the document."""
    segment_udf = make_text_udf(
        partial(_find_anchored_segments, min_bytes, reach),
        _CUTS_SCHEMA,
        slice_bytes=2**15,
    )
    segment = F.col("cut")
    return chunks_df.withColumn("cut", F.explode(segment_udf("data")["cuts"])).select(
        *_KEY_COLUMNS,
        (F.col("start") + segment["start"]).alias("start"),
        "cut.length",
        "cut.anchor",
        "cut.recurs",
        F.substring("data", segment["start"] + 1, segment["length"]).alias("data"),
    )


def _find_anchored_segments(
    min_bytes: int, reach: int, texts: Strings
) -> dict[str, pa.Array]:
    """Group consecutive windows with the same anchor into segments of at most `reach` windows.

    `recurs` flags segments whose anchor occurs more than once within the segment.
    """
    hashes = window_hashes(texts.data, min_bytes - reach + 1)
    anchors = sliding_reduce(hashes, reach, np.minimum)
    run_start_mask = is_run_start(anchors)
    run_start_mask[texts.bounds[texts.bounds < len(anchors)]] = True
    starts = np.flatnonzero(run_start_mask)
    text_ids = np.searchsorted(texts.bounds, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(anchors)), texts.bounds[text_ids + 1] - min_bytes + 1
    )

    segment_counts = np.maximum(stops - starts + reach - 1, 0) // reach
    run_ids, segment_indices = expand_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    starts = starts[run_ids] + segment_indices * reach
    text_ids = text_ids[run_ids]
    stops = np.minimum(stops[run_ids], starts + reach)
    # If a window starts with its anchor and the next window has the same one, it must occur twice.
    anchor_positions = np.flatnonzero(hashes[: len(anchors)] == anchors)
    segments = build_struct_lists(
        np.searchsorted(text_ids, np.arange(len(texts) + 1)),
        start=starts - texts.bounds[text_ids],
        length=stops - starts + min_bytes - 1,
        anchor=anchors[starts].view(np.int64),
        recurs=np.searchsorted(anchor_positions, starts)
        < np.searchsorted(anchor_positions, stops - 1),
    )
    return {"cuts": segments}


def _filter_shared_anchors(segments_df: DataFrame, skew_threshold: int) -> DataFrame:
    """Keep segments whose anchor occurs more than once, flagging skewed anchors as `crowded`."""
    anchor_stats_df = build_lookup(
        segments_df, "anchor", F.count("*").alias("n"), F.max("recurs").alias("recurs")
    )
    shared_anchors_df = anchor_stats_df.where((F.col("n") > 1) | F.col("recurs"))
    skew_flags_df = shared_anchors_df.select(
        "anchor", (F.col("n") > skew_threshold).alias("crowded")
    )
    return segments_df.drop("recurs").join(skew_flags_df, "anchor")


def _attach_segment_bytes(texts: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Add each segment's bytes, grouping segments by document so each text joins to one row."""
    segment = F.struct("start", "length", "anchor", "crowded")
    doc_segments_df = checkpoint_and_cleanup(
        segments_df.groupBy(*_KEY_COLUMNS).agg(F.collect_set(segment).alias("cuts"))
    )

    def extract_segments(data: Column) -> Column:
        return F.transform(
            "cuts",
            lambda seg: seg.withField(
                "data", F.substring(data, seg.start + 1, seg.length)
            ),
        )

    return texts.join(doc_segments_df, _KEY_COLUMNS).select(
        *_KEY_COLUMNS, F.inline(let(F.col("data"), extract_segments))
    )


def _find_repeats_in_segments(segments_df: DataFrame, min_bytes: int) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches):
            spans = _find_repeats_by_anchor(
                batch["data"], batch["anchor"].to_numpy(), min_bytes
            )
            yield batch.select([*_KEY_COLUMNS, "start"]).append_column("spans", spans)

    partitioned_df = segments_df.select(
        *_KEY_COLUMNS, "start", "anchor", "data"
    ).repartition("anchor")
    spans_df = partitioned_df.sortWithinPartitions("anchor").mapInArrow(
        process_partition, f"key_id long, key_text long, start int, spans {SPANS_TYPE}"
    )
    doc_offsets = [
        (F.col("start") + F.col("span")[field]).alias(field)
        for field in ("start", "end")
    ]
    return spans_df.withColumn("span", F.explode("spans")).select(
        *_KEY_COLUMNS, *doc_offsets
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by anchor so that all rows for an anchor are in the same batch."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        anchors = batch["anchor"].to_numpy()
        last_group_start = np.searchsorted(anchors, anchors[-1])
        if last_group_start:
            yield batch[:last_group_start]
        carryover = [batch[last_group_start:]]
    yield from carryover


def _find_repeats_by_anchor(
    data: pa.Array, anchors: np.ndarray, min_bytes: int
) -> pa.ListArray:
    """Return the repeated spans in each segment.

    Identical segments are deduplicated before suffix sorting and weighted by their count.
    """
    keys = (
        np.cumsum(is_run_start(anchors)) << 32
        | data.dictionary_encode().indices.to_numpy()
    )
    _, first_indices, inverse, counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    unique_segments = data.take(first_indices)
    group_offsets = np.append(
        np.flatnonzero(is_run_start(anchors[first_indices])), len(unique_segments)
    )
    spans = []
    for block in slices(Strings.of(unique_segments).bounds[group_offsets], BLOCK_BYTES):
        rows = slice(group_offsets[block.start], group_offsets[block.stop])
        spans.append(
            _find_repeats_in_block(
                Strings.of(unique_segments[rows]), counts[rows], min_bytes
            )
        )
    return pa.concat_arrays(spans).take(inverse)


def _find_repeats_in_block(
    segments: Strings, counts: np.ndarray, min_bytes: int
) -> pa.ListArray:
    suffix_array = build_suffix_array(segments.data)
    window_ids = np.cumsum(build_lcp_array(segments.data, suffix_array) < min_bytes)
    segment_ids = offsets_to_group_ids(segments.bounds)[suffix_array]
    weights = counts[segment_ids] * (
        suffix_array + min_bytes <= segments.bounds[1:][segment_ids]
    )
    repeat_starts = suffix_array[
        (np.bincount(window_ids, weights)[window_ids] > 1) & (weights > 0)
    ]
    starts, stops = runs(
        range_coverage_mask(
            repeat_starts, repeat_starts + min_bytes, len(suffix_array)
        ),
        segments.bounds,
    )
    span_offsets = np.searchsorted(starts, segments.bounds)
    segment_starts = segments.bounds[offsets_to_group_ids(span_offsets)]
    return build_struct_lists(
        span_offsets, start=starts - segment_starts, end=stops - segment_starts
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently. A gap occurs wherever a start exceeds the previous end.
    """

    def merge(endpoints: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return F.ifnull(
                F.get(endpoints.starts, index + 1) > F.get(endpoints.ends, index),
                F.lit(True),
            )

        starts = F.filter(endpoints.starts, lambda _, i: has_gap_after(i - 1))
        ends = F.filter(endpoints.ends, lambda _, i: has_gap_after(i))
        return F.arrays_zip(starts, ends).cast(SPANS_TYPE)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return let(F.struct(starts.alias("starts"), ends.alias("ends")), merge)
