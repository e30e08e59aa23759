"""On-disk token id storage, compressed per document with a shared Zstandard dictionary.

Short documents compress poorly on their own, and block compression prevents random access. A
dictionary trained on the corpus's id arrays gives each document the statistics of a larger block.
A store contains:

- `manifest.json`: the id dtype, the tokenizer and dictionary hashes, and the ordered shard list;
- `<sha256>.dictionary`: the compression dictionary, named by its hash;
- `shard-*.zst`: one frame per document, holding its ids as little-endian unsigned integers;
- `index-*/`: a Parquet index of each document's shard, byte offset, length and first token.

Each task attempt writes its own file, the index references only files from committed attempts, and
the manifest is written last, so executor loss and aborted runs cannot corrupt a store.
"""

import hashlib
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import tokenizers
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.llm.arrays import sizes_to_offsets, is_run_start
from bevmart.llm.batches import (
    WorkerCachedBroadcast,
    Strings,
    make_text_udf,
    slices,
    limit_arrow_batch_size,
)
from bevmart.llm.rows import valid_utf8_text
from bevmart.llm.vocabularies import TextEncoder, id_type, resolve_vocabulary_file
from bevmart.storage.filesystem import HadoopFolder

MANIFEST_FILE = "manifest.json"
INDEX_SCHEMA = (
    "doc_id long, shard long, file string, offset long, length long, first_token long,"
    " n_tokens long"
)

# Train the dictionary only on texts up to this size; longer texts benefit little from it.
SHORT_TEXT_BYTES = 4096

_SLICE_BYTES = 2**21


class TokenStore:
    """Spark reader for a committed token store."""

    def __init__(self, spark: SparkSession, path: str):
        folder = HadoopFolder(spark, path)
        self.manifest = json.loads(folder.read_text(MANIFEST_FILE))
        self._spark = spark
        self._path = path
        self._uri = folder.uri()

    def index(self) -> DataFrame:
        """Return each document's location. `first_token` is relative to the start of its shard."""
        return self._spark.read.schema(INDEX_SCHEMA).parquet(
            f"{self._path}/{self.manifest['index']}"
        )

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

        `predicate` filters the index, so only the bytes of matching documents are read.
        """
        index_df = self.index() if predicate is None else self.index().where(predicate)
        return self._scan(
            index_df, "ids array<int>", partial(pa.array, type=pa.list_(pa.int32()))
        )

    def checksums(self) -> DataFrame:
        """Like `read`, but replace `ids` with `ids_crc32`, their CRC-32 as little-endian int32."""

        def compute_crc32(documents: list[np.ndarray]) -> pa.Array:
            return pa.array([zlib.crc32(ids) for ids in documents], pa.int64())

        return self._scan(self.index(), "ids_crc32 long", compute_crc32)

    def _scan(
        self, index_df: DataFrame, column_ddl: str, convert: Callable
    ) -> DataFrame:
        uri, manifest = self._uri, self.manifest
        reader = WorkerCachedBroadcast(self._spark, lambda: _ShardReader(uri, manifest))
        column_names = ["doc_id", "start", "n_tokens", column_ddl.split()[0]]

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in chain.from_iterable(map(_group_adjacent_entries, batches)):
                starts, documents = reader.get().read(entries)
                columns = [
                    entries["doc_id"],
                    starts,
                    entries["n_tokens"],
                    convert(documents),
                ]
                yield pa.record_batch(columns, column_names)

        return index_df.mapInArrow(
            scan_partition, f"doc_id long, start long, n_tokens long, {column_ddl}"
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str | os.PathLike,
    end_id: int = 0,
    max_samples: int = 2_000,
    dictionary_bytes: int = 2**16,
    level: int = 3,
) -> TokenStore:
    """Tokenize texts with a `tokenizers` JSON file, append `end_id`, and write in `doc_id` order.

    Null `doc_id` values sort last. Rows with a duplicate `doc_id` are all kept, ordered by text
    hash. Null or empty text is stored as just `end_id`, and empty input produces a store with no
    shards. Other columns are dropped. The dictionary is trained on at most `max_samples` short
    texts, which affects only file size. An existing store is never overwritten.

    The texts are shuffled once and written as one shard per partition. `path` must be on a file
    system that both Spark and Arrow can access from every executor.
    """
    spark = docs.sparkSession
    folder = HadoopFolder(spark, path)
    if folder.exists() and MANIFEST_FILE in folder.names():
        raise FileExistsError(f"{path} already holds a token store")
    limit_arrow_batch_size(spark)
    tokenizer_json = resolve_vocabulary_file(tokenizer).read_text("utf-8")
    max_id = max(
        end_id, *tokenizers.Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_dtype = id_type(max_id + 1)
    encoder = WorkerCachedBroadcast(spark, lambda: TextEncoder(tokenizer_json))

    def serialize(texts: Strings) -> Strings:
        ids, bounds = encoder.get().encode(texts)
        ids = np.insert(ids.astype(id_dtype), bounds[1:], end_id)
        return Strings(
            ids.view(np.uint8),
            sizes_to_offsets(np.diff(bounds) + 1) * id_dtype.itemsize,
        )

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = _train_dictionary(
        _sample_documents(docs, serialize, max_samples), dictionary_bytes
    )
    manifest = {
        "id_type": id_dtype.str,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "index": f"index-{uuid4().hex}",
    }
    fs, root = _resolve_arrow_path(folder.uri())
    fs.create_dir(root)
    with fs.open_output_stream(
        f"{root}/{manifest['dictionary_sha256']}.dictionary"
    ) as stream:
        stream.write(dictionary)

    write_partition = partial(
        _write_shard, folder.uri(), serialize, id_dtype.itemsize, dictionary, level
    )
    index_path = f"{path}/{manifest['index']}"
    _sort_by_doc_id(docs).mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        index_path
    )
    manifest["shards"] = _list_shards(
        spark.read.schema(INDEX_SCHEMA).parquet(index_path)
    )
    folder.publish_text(MANIFEST_FILE, json.dumps(manifest, indent=1))
    return TokenStore(spark, path)


def _sample_documents(docs: DataFrame, serialize: Callable, limit: int) -> list[bytes]:
    """Uniformly sample at most `limit` distinct short texts and return their serialized ids."""
    modulus = max(docs.count() // (2 * limit), 1)
    candidates = docs.where(F.octet_length("text").between(1, SHORT_TEXT_BYTES))
    candidates = (
        candidates.where(F.pmod(F.xxhash64("text"), F.lit(modulus)) == 0)
        .select("text")
        .distinct()
    )
    serialize_udf = make_text_udf(
        lambda texts: {"ids": serialize(texts).arrow()}, "ids binary"
    )
    sample_df = candidates.orderBy(F.xxhash64("text")).limit(limit)
    return [
        bytes(row[0])
        for row in sample_df.select(serialize_udf(valid_utf8_text())["ids"]).collect()
    ]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        # Too little training data. Fall back to a raw-content dictionary, which can be any bytes.
        return b"".join(samples)[:size].ljust(8, b"\0")


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by `doc_id`.

    The two tiebreaker keys reduce skew by letting a hot id, or even duplicate rows, span shards.
    """
    keyed_df = docs.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "origin"]
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.select("doc_id", valid_utf8_text().alias("text"))


def _write_shard(
    uri: str,
    serialize: Callable[[Strings], Strings],
    id_bytes: int,
    dictionary: bytes,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to a new shard file and yield their index entries."""
    if (first_batch := next(batches, None)) is None:
        return
    compress = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    ).compress
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06}-{uuid4().hex[:12]}.zst"
    fs, root = _resolve_arrow_path(uri)
    byte_offset = token_offset = 0
    with fs.open_output_stream(f"{root}/{file_name}", compression=None) as stream:
        for batch in chain([first_batch], batches):
            for rows in slices(Strings.of(batch["text"]).bounds, _SLICE_BYTES):
                ids = serialize(Strings.of(batch["text"][rows]))
                frames = [
                    compress(ids.data[start:stop])
                    for start, stop in pairwise(ids.bounds)
                ]
                stream.write(b"".join(frames))
                byte_offsets = byte_offset + sizes_to_offsets(
                    np.array([len(frame) for frame in frames])
                )
                token_offsets = token_offset + ids.bounds // id_bytes
                byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "shard": pa.repeat(shard_id, len(frames)),
                        "file": pa.repeat(file_name, len(frames)),
                        "offset": byte_offsets[:-1],
                        "length": np.diff(byte_offsets),
                        "first_token": token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                    }
                )


def _list_shards(index_df: DataFrame) -> list[dict]:
    """Return a manifest entry per non-empty partition, with its global token offset as `start`."""
    shard_totals = index_df.groupBy("shard", "file").agg(
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
        F.sum("length").alias("bytes"),
    )
    shards, start = [], 0
    for row in sorted(shard_totals.collect()):
        shards.append({**row.asDict(), "start": start})
        start += row.tokens
    return shards


def _group_adjacent_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries into contiguous byte ranges that each need one bounded-size read."""
    offsets = entries["offset"].to_numpy()
    lengths = entries["length"].to_numpy()
    is_range_start = is_run_start(entries["shard"].to_numpy())
    is_range_start[1:] |= offsets[1:] != (offsets + lengths)[:-1]
    for start, stop in pairwise([*np.flatnonzero(is_range_start), len(entries)]):
        for rows in slices(sizes_to_offsets(lengths[start:stop]), _SLICE_BYTES):
            yield entries[start:stop][rows]


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path, mapping the `s3a` scheme to `s3`."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class _ShardReader:
    def __init__(self, uri: str, manifest: dict):
        self._files, self._root = _resolve_arrow_path(uri)
        expected_hash = manifest["dictionary_sha256"]
        with self._files.open_input_file(
            f"{self._root}/{expected_hash}.dictionary"
        ) as file:
            dictionary = file.read()
        if hashlib.sha256(dictionary).hexdigest() != expected_hash:
            raise ValueError(
                f"The dictionary in {uri} is not the one that its shards need"
            )
        self._codec = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        self._id_type = manifest["id_type"]
        self._starts = {shard["file"]: shard["start"] for shard in manifest["shards"]}

    def read(self, entries: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the global token offsets and token ids of contiguous documents in one shard."""
        file_name = entries["file"][0].as_py()
        bounds = sizes_to_offsets(entries["length"].to_numpy())
        with self._files.open_input_file(f"{self._root}/{file_name}") as file:
            frames = file.read_at(bounds[-1], entries["offset"][0].as_py())
        documents = [
            np.frombuffer(
                self._codec.decompress(frames[start:stop]), self._id_type
            ).astype("<i4")
            for start, stop in pairwise(bounds)
        ]
        return self._starts[file_name] + entries["first_token"].to_numpy(), documents
