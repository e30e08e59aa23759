"""Caching wrappers for public tokenizers, so a worker encodes each distinct word only once.

Vocabulary files are read on the driver and broadcast to the executors.
"""

import base64
import json
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from bevmart.llm.arrays import sizes_to_offsets, sum_per_group
from bevmart.llm.batches import NON_SPACE, Strings

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The libraries slow down or fail on very long words, so `WordEncoder` chunks them at this length.
MAX_WORD_LENGTH = 2_000

MEMO_BYTES = 48 * 2**20
MEMO_SLOTS = 2**22


def resolve_vocabulary_file(name: str | os.PathLike) -> Path:
    """Resolve `name` as a file path, falling back to the `TOKENIZER_DIR` directory."""
    for path in (Path(name), Path(os.environ.get("TOKENIZER_DIR", "."), name)):
        if path.is_file():
            return path
    raise FileNotFoundError(
        f"{name} is neither a file nor in the folder that TOKENIZER_DIR names"
    )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a `.tiktoken` file into a token-to-id mapping."""
    lines = map(bytes.split, content.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def id_type(vocabulary_size: int) -> np.dtype:
    """Return little-endian uint16 if it can hold every token id, otherwise uint32."""
    return np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")


class WordCache:
    """Memoizes a per-word function, clearing the cache when it exceeds `MEMO_BYTES`.

    Each hash slot points to one cached word. Collisions are detected by comparing bytes.
    """

    def __init__(self, compute: Callable[[Strings], pa.Array]):
        self._compute = compute
        self._noise = np.random.default_rng(0).integers(
            MEMO_SLOTS, size=2**13, dtype=np.int32
        )
        self._forget()

    def __call__(self, words: Strings) -> pa.Array:
        if self._words.nbytes + self._answers.nbytes > MEMO_BYTES:
            self._forget()
        slots = self._slots(words)
        keys = words.arrow().cast(pa.binary())
        entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), keys))
        if len(misses):
            new_keys = keys.take(misses)
            entries[misses] = len(self._words) + np.arange(len(new_keys))
            self._entries[slots[misses]] = entries[misses]
            self._words = pa.concat_arrays([self._words, new_keys])
            self._answers = pa.concat_arrays(
                [self._answers, self._compute(Strings.of(new_keys))]
            )
            pa.default_memory_pool().release_unused()
        return self._answers.take(entries)

    def _forget(self) -> None:
        self._entries = np.zeros(MEMO_SLOTS, np.int32)
        self._words = pa.array([b""])
        self._answers = self._compute(Strings.of(self._words))

    def _slots(self, words: Strings) -> np.ndarray:
        positions = np.arange(len(words.data)) - np.repeat(
            words.bounds[:-1], np.diff(words.bounds)
        )
        return (
            sum_per_group(self._noise[(positions & 31) << 8 | words.data], words.bounds)
            % MEMO_SLOTS
        )


@dataclass(frozen=True)
class WordEncoder:
    """Encodes each word as if preceded by a space. `is_fallback` flags partial-character ids."""

    encode: Callable[[Strings], pa.ListArray]
    is_fallback: np.ndarray


def load_word_encoder(file_name: str, content: bytes) -> WordEncoder:
    """Build an encoder from the contents of a SentencePiece `.model` or a `.tiktoken` file."""
    if file_name.endswith(".model"):
        encode, is_fallback = _load_sentencepiece(content)
    elif file_name.endswith(".tiktoken"):
        encode, is_fallback = _load_tiktoken(content)
    else:
        raise ValueError(f"{file_name} is neither a .model nor a .tiktoken file")
    list_type = pa.list_(pa.from_numpy_dtype(id_type(len(is_fallback))))

    def encode_words(words: Strings) -> pa.ListArray:
        texts = words.decoded()
        chunk_starts = [range(0, len(text), MAX_WORD_LENGTH) for text in texts]
        chunks = [
            text[i : i + MAX_WORD_LENGTH]
            for text, starts in zip(texts, chunk_starts)
            for i in starts
        ]
        ids = pa.array(encode(chunks), list_type)
        word_offsets = sizes_to_offsets(
            np.array([len(starts) for starts in chunk_starts])
        )
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    return WordEncoder(encode_words, is_fallback)


def build_shared_word_cache(encoders: Mapping[str, WordEncoder]) -> WordCache:
    """Build a cache that stores each word once and returns a struct of its ids per encoder."""

    def encode(words: Strings) -> pa.StructArray:
        ids = [encoder.encode(words) for encoder in encoders.values()]
        return pa.StructArray.from_arrays(ids, list(encoders))

    return WordCache(encode)


def _load_sentencepiece(content: bytes) -> tuple[Callable, np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    ids = list(range(model.vocab_size()))
    is_fallback = np.logical_or(model.is_byte(ids), model.is_unknown(ids))
    return lambda words: model.encode(words, num_threads=1), is_fallback


def _load_tiktoken(content: bytes) -> tuple[Callable, np.ndarray]:
    ranks = parse_ranks(content)
    model = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = np.zeros(model.n_vocab, bool)
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
    return (
        lambda words: [model.encode_ordinary(" " + word) for word in words],
        is_fallback,
    )


class TextEncoder:
    """Encodes full texts, matching `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer never merges across a word boundary followed by whitespace. For
    these tokenizers, texts are split at those boundaries and only uncached pieces are encoded.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._ids = pa.list_(pa.from_numpy_dtype(id_type(len(self._token_bytes))))
        self._memo = (
            WordCache(self._encode_pieces) if self._is_plain_byte_level() else None
        )

    def encode(self, texts: Strings) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._memo:
            is_boundary = _word_end_mask(texts)
            is_boundary[texts.bounds] = True
            piece_bounds = np.flatnonzero(is_boundary)
            pieces = Strings(texts.data, piece_bounds).arrow().dictionary_encode()
            ids = self._memo(Strings.of(pieces.dictionary)).take(pieces.indices)
            bounds = ids.offsets.to_numpy()[np.searchsorted(piece_bounds, texts.bounds)]
        else:
            ids = self._encode_each(texts)
            bounds = ids.offsets.to_numpy()
        return ids.values.to_numpy(), bounds.astype(np.int64)

    def _encode_each(self, texts: Strings) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids for text in texts.decoded()
        ]
        return pa.array(ids, self._ids)

    def _encode_pieces(self, pieces: Strings) -> pa.ListArray:
        """Encode pieces, concatenating those that cannot merge to avoid a slow call per piece."""
        is_batch_start = ~_word_end_mask(pieces)[pieces.bounds]
        is_batch_start[::128] = True
        ids = self._encode_each(
            Strings(pieces.data, pieces.bounds[is_batch_start])
        ).values
        byte_offsets = sizes_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(byte_offsets, pieces.bounds), ids
        )

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        config = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and config.get("type") == "ByteLevel"
            and config["use_regex"]
            and not config["add_prefix_space"]
            and not any(token.lstrip or token.rstrip for token in added_tokens)
            and all(
                "!" <= char <= "~" for token in added_tokens for char in token.content
            )
        )


def _word_end_mask(texts: Strings) -> np.ndarray:
    """Flag byte offsets where ASCII whitespace follows a character known not to be whitespace."""
    space_offsets = np.flatnonzero(~texts.matches(NON_SPACE))
    padded = np.concatenate([np.zeros(3, np.uint8), texts.data])
    prev3 = padded[space_offsets]
    prev2 = padded[1:][space_offsets]
    prev1 = padded[2:][space_offsets]
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    may_be_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_word_end = np.zeros(len(texts.data) + 1, bool)
    is_word_end[space_offsets] = ~may_be_space
    return is_word_end
