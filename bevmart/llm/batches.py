"""Helpers for running vectorized NumPy text processing in Spark tasks, in size-bounded slices."""

import gc
import pickle
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bevmart.llm.arrays import sizes_to_offsets, runs

# Intermediate arrays use tens of bytes per byte of text. A text over the limit gets its own slice.
MAX_SLICE_BYTES = 2**19
MAX_SLICE_ROWS = 2**12

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23


def make_byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = make_byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Strings:
    """Byte strings in a contiguous buffer: string i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(values: pa.Array) -> "Strings":
        """Build from an Arrow string or binary array, treating nulls as empty strings."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = values.buffers()
        bounds = np.frombuffer(offset_buffer, np.int64)[values.offset :][
            : len(values) + 1
        ]
        return Strings(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def arrow(self) -> pa.LargeBinaryArray:
        """Return a zero-copy Arrow view of the strings."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def decoded(self) -> list[str]:
        """Decode to Python strings. The data must be valid UTF-8."""
        return (
            self.arrow().view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )

    def lower(self) -> "Strings":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Strings(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def matches(self, byte_class: bytes) -> np.ndarray:
        """Return a mask of the bytes in `byte_class`, a table built by `make_byte_class`."""
        return np.frombuffer(self.data.tobytes().translate(byte_class), bool)

    def words(
        self, byte_class: bytes = NON_SPACE, alone: bytes | None = None
    ) -> "Words":
        """Tokenize into maximal runs of `byte_class`. Bytes in `alone` form single-byte words."""
        breaks = self.bounds
        if alone:
            standalone_positions = np.flatnonzero(self.matches(alone))
            breaks = np.concatenate(
                [breaks, standalone_positions, standalone_positions + 1]
            )
        starts, stops = runs(self.matches(byte_class), breaks)
        return Words(self.data, starts, stops, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word i is `data[starts[i]:stops[i]]`.

    Text j contains the words from `bounds[j]` up to, but not including, `bounds[j + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def arrow(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow array, without separators."""
        offsets = np.full(2 * len(self) + 1, len(self.data))
        offsets[:-1:2], offsets[1::2] = self.starts, self.stops
        return Strings(self.data, offsets).arrow().take(np.arange(0, 2 * len(self), 2))

    def numbered(self) -> tuple[np.ndarray, Strings]:
        """Dictionary-encode the words, returning each word's ID and the vocabulary."""
        encoded = self.arrow().dictionary_encode()
        return encoded.indices.to_numpy(), Strings.of(encoded.dictionary)

    def spaced(self) -> Strings:
        """Append a space to each word, so that any n-gram is a contiguous slice of the data."""
        words = Strings.of(self.arrow())
        data = np.insert(words.data, words.bounds[1:], ord(" "))
        return Strings(data, sizes_to_offsets(np.diff(words.bounds) + 1))


def slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive groups with at most `max_size` values, or one oversized group."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list of structs per group."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches, unless the session already sets a limit.

    By default a batch can reach 64 MB, and the JVM and Python each hold two or three batches.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def make_text_udf(
    func: Callable[..., Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    slice_bytes: int = MAX_SLICE_BYTES,
) -> Callable[..., Column]:
    """Create a struct-valued Arrow UDF over a text column and any extra columns `func` accepts.

    `func` receives the texts of one slice as `Strings` and returns an array for each schema field.
    """
    limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        chunks = [pa.array([], arrow_type)]
        for rows in slices(Strings.of(texts).bounds, slice_bytes):
            result = func(
                Strings.of(texts[rows]), *(column[rows] for column in extra_columns)
            )
            arrays = [
                pa.array(result[field.name]).cast(field.type) for field in arrow_type
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # Mark as nondeterministic so Spark does not inline the UDF in a later filter and run it twice.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()


class WorkerCachedBroadcast:
    """A bounded-size object that is broadcast once per executor and built once per Python worker.

    Each worker reuses the object, including any state it has cached, for all its tasks in a stage.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], object]):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self):
        """Return this worker's instance, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            # Workers are reused, so free any objects left over from an earlier stage.
            gc.collect()
            pa.default_memory_pool().release_unused()
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]
