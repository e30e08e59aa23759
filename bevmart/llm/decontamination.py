"""Benchmark contamination detection in training data, using a broadcast hash set of word n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every n-gram
of a benchmark item is indexed; an item with fewer than `n` words is indexed whole. Documents are
scanned without a shuffle, and each hash match is verified word by word to rule out collisions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bevmart.llm.arrays import (
    sizes_to_offsets,
    range_coverage_mask,
    expand_ranges,
    is_run_start,
    offsets_to_group_ids,
    runs,
    sliding_reduce,
    sum_per_group,
    count_unique,
    window_hashes,
)
from bevmart.llm.batches import (
    WorkerCachedBroadcast,
    Strings,
    Words,
    make_byte_class,
    make_text_udf,
    build_struct_lists,
)
from bevmart.llm.rows import (
    SPANS_TYPE,
    checkpoint_and_cleanup,
    pack_columns,
    unpack_columns,
    remove_spans,
)
from bevmart.operators.running import range_partition, sum_preceding

WORD_BYTES = make_byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# Maximum bytes of benchmark text per broadcast. The n-gram index is about five times this size.
BROADCAST_TEXT_BYTES = 16 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = 10,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add columns describing each text's n-gram overlap with a `benchmark` of `item_id` and `text`.

    - `n_words` and `n_hit`: the total word count and the number of words in any matching n-gram;
    - `hit_spans`: the runs of matched words, as byte offsets with an exclusive end;
    - `item_ids`: the distinct IDs, as sorted strings, of items with a matching n-gram.

    Null texts have no words, in either input. An item with a null ID still matches but is not
    listed, and an empty benchmark matches nothing. A benchmark larger than `broadcast_bytes` is
    split into chunks of that size and the corpus is scanned once per chunk, with the same result.
    """
    scanned_df = _scan_for_contamination(docs, benchmark, n, broadcast_bytes)
    output_columns = ("n_words", "n_hit", "hit_spans", "item_ids")
    return unpack_columns(scanned_df, **{name: F.col(name) for name in output_columns})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, leaving the rest unchanged."""
    scanned_df = _scan_for_contamination(docs, benchmark, n, BROADCAST_TEXT_BYTES)
    return scanned_df.where(F.col("n_hit") == 0).select("doc.*")


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, n: int = 10
) -> DataFrame:
    """Remove the `hit_spans` from each text, keeping all rows. Null texts stay null."""
    text = F.col("doc.text")
    clean_text = remove_spans(text.cast("binary"), F.col("hit_spans")).cast("string")
    scanned_df = _scan_for_contamination(docs, benchmark, n, BROADCAST_TEXT_BYTES)
    return unpack_columns(
        scanned_df, text=F.when(F.col("n_hit") > 0, clean_text).otherwise(text)
    )


def _scan_for_contamination(
    docs: DataFrame, benchmark: DataFrame, n: int, broadcast_bytes: int
) -> DataFrame:
    if n < 1:
        raise ValueError("A window needs at least one word")
    df = pack_columns(
        docs,
        hit_spans=F.array().cast(SPANS_TYPE),
        item_ids=F.array().cast("array<string>"),
    )
    for chunk_index, chunk in enumerate(_split_benchmark(benchmark, broadcast_bytes)):
        if chunk_index:
            # Materialize the previous scan before building the next index, so no worker holds two.
            df = checkpoint_and_cleanup(df)
        df = df.withColumn("found", _scan(df, BenchmarkSet(chunk, n))).select(
            "doc",
            "found.n_words",
            "found.n_hit",
            "found.hit_spans",
            F.sort_array(F.array_union("item_ids", "found.item_ids")).alias("item_ids"),
        )
    return df


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items in chunks that exceed `max_bytes` by at most one item."""
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        yield items_df.toArrow()
        return
    partitioned = range_partition(items_df, [], ["item_id", "text"]).with_running(
        before=sum_preceding(item_bytes)
    )
    items_df = checkpoint_and_cleanup(partitioned.rows())
    for offset in range(0, total_bytes, max_bytes):
        yield items_df.where(
            F.col("before").between(offset, offset + max_bytes - 1)
        ).toArrow()


def _scan(df: DataFrame, benchmark_set: "BenchmarkSet") -> Column:
    broadcast_set = WorkerCachedBroadcast(df.sparkSession, lambda: benchmark_set)

    def find_matches(texts: Strings, previous_spans: pa.ListArray) -> dict:
        words = texts.lower().words(WORD_BYTES)
        is_hit, item_ids = broadcast_set.get().search(words)
        is_hit |= _words_in_spans(previous_spans, texts, words)
        starts, stops = runs(is_hit, words.bounds)
        offsets = np.searchsorted(starts, words.bounds)
        base = texts.bounds[offsets_to_group_ids(offsets)]
        return {
            "n_words": np.diff(words.bounds),
            "n_hit": sum_per_group(stops - starts, offsets),
            "hit_spans": build_struct_lists(
                offsets,
                start=words.starts[starts] - base,
                end=words.stops[stops - 1] - base,
            ),
            "item_ids": item_ids,
        }

    schema = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
    return make_text_udf(find_matches, schema, slice_bytes=2**20)(
        "doc.text", "hit_spans"
    )


def _words_in_spans(spans: pa.ListArray, texts: Strings, words: Words) -> np.ndarray:
    """Return a mask of the words that fall within their text's spans."""
    text_starts = np.repeat(texts.bounds[:-1], spans.value_lengths().to_numpy())
    starts, stops = (
        np.searchsorted(
            words.starts, text_starts + spans.flatten().field(field_name).to_numpy()
        )
        for field_name in ("start", "end")
    )
    in_span = np.zeros(len(words), bool)
    in_span[expand_ranges(starts, stops)[1]] = True
    return in_span


class BenchmarkSet:
    """An n-gram index of benchmark items, with words encoded as vocabulary IDs."""

    def __init__(self, items: pa.Table, n: int):
        words = Strings.of(items["text"].combine_chunks()).lower().words(WORD_BYTES)
        word_ids, vocabulary = words.numbered()
        self._vocabulary = vocabulary.arrow()
        self._item_ids = items["item_id"].combine_chunks()
        self._has_id = self._item_ids.is_valid().to_numpy(zero_copy_only=False)
        widths = np.minimum(np.diff(words.bounds), n)
        self._tables = []
        for width in np.unique(widths[widths > 0]).tolist():
            item_idx = np.flatnonzero(widths == width)
            range_ids, starts = expand_ranges(
                words.bounds[item_idx], words.bounds[item_idx + 1] - width + 1
            )
            self._tables.append(
                _NgramHashTable(word_ids, width, starts, item_idx[range_ids])
            )

    def search(self, words: Words) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words in matching n-grams, and the matched item IDs per text."""
        word_ids = pc.index_in(words.arrow(), self._vocabulary).fill_null(-1).to_numpy()
        doc_idx = offsets_to_group_ids(words.bounds)
        starts, stops, doc_item_pairs = ([np.zeros(0, np.int64)] for _ in range(3))
        for table in self._tables:
            pos = np.flatnonzero(
                sliding_reduce(word_ids >= 0, table.width, np.logical_and)
            )
            pos, ngram_ids = table.find(
                word_ids, pos[doc_idx[pos] == doc_idx[pos + table.width - 1]]
            )
            starts.append(pos)
            stops.append(pos + table.width)
            hit_docs, ngram_ids = np.divmod(
                count_unique(doc_idx[pos] << 32 | ngram_ids)[0], 2**32
            )
            hit_idx, item_idx = table.items_of(ngram_ids)
            doc_item_pairs.append(
                (hit_docs[hit_idx] << 32 | item_idx)[self._has_id[item_idx]]
            )
        hit_docs, item_idx = np.divmod(
            count_unique(np.concatenate(doc_item_pairs))[0], 2**32
        )
        offsets = np.searchsorted(hit_docs, np.arange(len(words.bounds)))
        is_hit = range_coverage_mask(
            np.concatenate(starts), np.concatenate(stops), len(words)
        )
        return is_hit, pa.ListArray.from_arrays(offsets, self._item_ids.take(item_idx))


class _NgramHashTable:
    """A hash table mapping the distinct n-grams of one width to the items that contain them."""

    def __init__(
        self, word_ids: np.ndarray, width: int, starts: np.ndarray, item_idx: np.ndarray
    ):
        hashes = window_hashes(word_ids, width)[starts]
        order = np.argsort(hashes)
        hashes, starts = hashes[order], starts[order]
        is_first = is_run_start(hashes)
        for offset in range(width):
            is_first |= is_run_start(word_ids[starts + offset])
        self.width, self._numbers = width, word_ids
        self._hashes = hashes[is_first]
        self._starts = starts[is_first].astype(np.int32)
        self._items = item_idx[order].astype(np.int32)
        self._item_bounds = np.append(np.flatnonzero(is_first), len(order)).astype(
            np.int32
        )
        bucket_bits = len(self._hashes).bit_length()
        self._shift = np.uint64(64 - bucket_bits)
        bucket_sizes = np.bincount(self._bucket(self._hashes), minlength=2**bucket_bits)
        self._buckets = sizes_to_offsets(bucket_sizes).astype(np.int32)

    def find(
        self, word_ids: np.ndarray, at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `at` where an indexed n-gram starts, and those n-grams' IDs."""
        hashes = window_hashes(word_ids, self.width)[at]
        buckets = self._bucket(hashes)
        probe_idx, ngram_ids = expand_ranges(
            self._buckets[buckets], self._buckets[buckets + 1]
        )
        is_match = hashes[probe_idx] == self._hashes[ngram_ids]
        at = at[probe_idx[is_match]]
        ngram_ids = ngram_ids[is_match]
        for offset in range(self.width):
            is_match = (
                word_ids[at + offset] == self._numbers[self._starts[ngram_ids] + offset]
            )
            at, ngram_ids = at[is_match], ngram_ids[is_match]
        return at, ngram_ids

    def items_of(self, ngram_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into `ngram_ids` and items containing each n-gram."""
        input_idx, postings = expand_ranges(
            self._item_bounds[ngram_ids], self._item_bounds[ngram_ids + 1]
        )
        return input_idx, self._items[postings]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).astype(np.int64)
