"""Two-stage language identification: predict the family, then the language within it.

A one-vs-rest linear SVM per family selects the family. Within that family, one-vs-one SVMs vote on
the language. Each is trained on a single pair of languages, so it can focus on their small
differences. See Goutte et al., "The NRC System for Discriminating Similar Languages" (2014).
Features are hashed byte n-grams (n = 1 to 4) over the words of the full text.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bevmart.llm.arrays import offsets_to_group_ids, sum_per_group, count_unique
from bevmart.llm.batches import (
    WorkerCachedBroadcast,
    Strings,
    make_byte_class,
    make_text_udf,
)
from bevmart.llm.rows import valid_utf8_text, with_struct_fields
from bevmart.llm.svm import SparseRows, train_svm

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other label forms its own family.
LANGUAGE_FAMILIES = {
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Indo-Aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayo-Polynesian": ("id", "jv", "ms", "su", "tl"),
}

FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 4

# Each classifier has 256 KB of weights, so this caps the broadcast model at 128 MB.
MAX_CLASSIFIERS = 512

_LETTERS = make_byte_class(rb"[a-z\x80-\xFF]")
_SLICE_BYTES = 2**17

# Chunk size in bytes for counting the n-grams of long texts.
_STEP = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """Languages per family, and SVM weights keyed by (positive languages, negative languages)."""

    families: Mapping[str, tuple[str, ...]]
    machines: Mapping[tuple[tuple[str, ...], tuple[str, ...]], np.ndarray]

    def predict(self, features: SparseRows, mask: np.ndarray) -> dict[str, np.ndarray]:
        """Predict family, language and score for the rows in `mask`; the rest are undetermined."""
        family, language = (
            np.full(len(features), UNDETERMINED, object) for _ in range(2)
        )
        score = np.zeros(len(features))
        best_family, family_confidence = self._choose_family(features)
        for family_idx, (name, members) in enumerate(self.families.items()):
            in_family = mask & (best_family == family_idx)
            lang_idx, lang_confidence = self._choose_member(
                features.where(in_family), members
            )
            family[in_family], language[in_family] = (
                name,
                np.array(members, object)[lang_idx],
            )
            score[in_family] = family_confidence[in_family] * lang_confidence
        return {"family_pred": family, "lang_pred": language, "score": score}

    def _choose_family(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        if len(self.families) < 2:
            return np.zeros(len(features), int), np.ones(len(features))
        margins = [
            features.dot(self.machines[split])
            for split in _one_vs_rest_splits(self.families)
        ]
        second, best = np.sort(margins, axis=0)[-2:]
        return np.argmax(margins, axis=0), _margin_to_confidence((best - second) / 2)

    def _choose_member(
        self, features: SparseRows, members: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pick the language by one-vs-one voting; ties go to the highest minimum confidence."""
        votes = np.zeros((len(members), len(features)))
        min_confidence = np.ones_like(votes)
        for first, second in combinations(range(len(members)), 2):
            margin = features.dot(self.machines[(members[first],), (members[second],)])
            for idx, lang_margin in ((first, margin), (second, -margin)):
                votes[idx] += lang_margin > 0
                min_confidence[idx] = np.minimum(
                    min_confidence[idx], _margin_to_confidence(lang_margin)
                )
        winner = np.argmax(votes + min_confidence / 2, axis=0)
        return winner, min_confidence[winner, np.arange(len(features))]


def train_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    examples_per_side: int = 1_000,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with no label or no letters.

    Each classifier is trained in its own task on at most `examples_per_side` distinct, untruncated
    texts per class. Texts are sampled by hash, so duplicates, row order and other columns do not
    affect the result. A label such as `pt-BR` belongs to the family of `pt`. If there are no valid
    rows, the model predicts `und` for every text.
    """
    valid_df = labelled_df.where(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_CLASSIFIERS + 1)
    )
    by_family = _group_by_family(sorted(lang for lang, _ in lang_counts), families)
    pairs = [
        ((a,), (b,))
        for members in by_family.values()
        for a, b in combinations(members, 2)
    ]
    classifiers = list(dict.fromkeys([*_one_vs_rest_splits(by_family), *pairs]))
    if len(classifiers) > MAX_CLASSIFIERS:
        raise ValueError(
            f"These labels and families need more than {MAX_CLASSIFIERS} machines"
        )
    if not classifiers:
        return LanguageModel(by_family, {})

    assignments = [
        {
            "machine": classifier_id,
            "lang": lang,
            "sign": sign,
            "quota": examples_per_side // len(langs),
        }
        for classifier_id, split in enumerate(classifiers)
        for sign, langs in zip((1, -1), split)
        for lang in langs
    ]
    assignments = F.broadcast(
        labelled_df.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    )
    examples = _sample_training_examples(
        valid_df, dict(lang_counts), examples_per_side
    ).join(assignments, "lang")
    examples = examples.where(F.col("rank") <= F.greatest("quota", F.lit(1)))

    def train_classifier(group: pa.Table) -> pa.Table:
        group = group.sort_by([("lang", "ascending"), ("rank", "ascending")])
        columns, values = (
            group[name].combine_chunks() for name in ("columns", "values")
        )
        features = SparseRows(
            *(a.to_numpy() for a in (columns.values, values.values, values.offsets))
        )
        weights = train_svm(features, group["sign"].to_numpy(), 2**FEATURE_BITS, cost)
        return pa.table(
            {"machine": group["machine"][:1], "weights": [weights.tobytes()]}
        )

    weights_df = examples.groupBy("machine").applyInArrow(
        train_classifier, "machine long, weights binary"
    )
    weights = {
        classifiers[i]: np.frombuffer(data, np.float32)
        for i, data in weights_df.collect()
    }
    return LanguageModel(by_family, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `family_pred`, `lang_pred` and a `score` from 0 to 1, using only the `text` column.

    The score increases with the smallest margin in each stage; it is not a calibrated probability.
    Null texts and texts with no letters get `und` and a score of 0. No shuffle is required.
    """
    broadcast_model = WorkerCachedBroadcast(docs.sparkSession, lambda: model)

    def predict(texts: Strings, has_letter: pa.Array) -> dict[str, np.ndarray]:
        mask = has_letter.fill_null(False).to_numpy(zero_copy_only=False)
        return broadcast_model.get().predict(extract_ngram_features(texts), mask)

    schema = "family_pred string, lang_pred string, score double"
    return with_struct_fields(
        docs,
        make_text_udf(predict, schema, _SLICE_BYTES)(valid_utf8_text(), _has_letter()),
    )


def extract_ngram_features(texts: Strings) -> SparseRows:
    """Return square roots of relative n-gram frequencies, giving unit L2 norm at any text length."""
    words = Strings.of(pc.utf8_lower(texts.arrow().view(pa.large_string()))).words(
        _LETTERS
    )
    spaced = words.spaced()
    row_keys = (
        offsets_to_group_ids(spaced.bounds[words.bounds], np.uint32) << FEATURE_BITS
    )
    chunks = (
        slice(start, start + _STEP + MAX_NGRAM_LENGTH - 1)
        for start in range(0, len(row_keys) + 1, _STEP)
    )
    keys, counts = reduce(
        _merge_counts,
        (_count_ngrams(spaced.data[chunk], row_keys[chunk]) for chunk in chunks),
    )
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    frequencies = counts / np.repeat(sum_per_group(counts, offsets), np.diff(offsets))
    columns = (keys & 2**FEATURE_BITS - 1).astype(np.int64)
    return SparseRows(columns, np.sqrt(frequencies, dtype=np.float32), offsets)


def _count_ngrams(
    data: np.ndarray, row_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams starting in the first `_STEP` bytes, keyed by packed (row, hash)."""
    ngrams = np.zeros(len(row_keys) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | data[offset:]
        # Knuth's multiplicative hash.
        hashed = row_keys[offset:] | ngrams * np.uint32(2654435761) >> 32 - FEATURE_BITS
        in_same_text = row_keys[offset:] == row_keys[: len(ngrams)]
        keys.append(hashed[:_STEP][in_same_text[:_STEP]])
    return count_unique(np.concatenate(keys))


def _merge_counts(
    *tallies: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*tallies))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts)


def _sample_training_examples(
    valid_df: DataFrame, lang_counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Return features and `rank` for the `limit` distinct texts with the lowest hashes per language."""
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 1) / 2.0**63
    rates = [1.5 * (limit + 10) / max(count, 1) for count in lang_counts.values()]
    rate = F.map_from_arrays(F.lit(list(lang_counts)), F.lit(rates))[F.col("lang")]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text"))
    sampled_df = valid_df.where(sample_key < rate).distinct().withColumn("rank", rank)

    def featurize(texts: Strings) -> dict[str, pa.Array]:
        features = extract_ngram_features(texts)
        return {
            "columns": pa.ListArray.from_arrays(features.bounds, features.columns),
            "values": pa.ListArray.from_arrays(features.bounds, features.values),
        }

    features_udf = make_text_udf(
        featurize, "columns array<int>, values array<float>", _SLICE_BYTES
    )
    return with_struct_fields(
        sampled_df.where(F.col("rank") <= limit), features_udf(valid_utf8_text())
    ).drop("text")


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, tuple[str, ...]]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    grouped = {}
    for language in languages:
        family = family_by_code.get(language) or family_by_code.get(
            language.split("-")[0], language
        )
        grouped[family] = (*grouped.get(family, ()), language)
    return grouped


def _one_vs_rest_splits(
    families: Mapping[str, tuple[str, ...]],
) -> Iterator[tuple[tuple, tuple]]:
    """Yield (family languages, all other languages) for each family, unless there are no others."""
    languages = [language for members in families.values() for language in members]
    for members in families.values():
        if others := tuple(
            language for language in languages if language not in members
        ):
            yield members, others


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _margin_to_confidence(margin: np.ndarray) -> np.ndarray:
    """Apply a sigmoid that gives 0.5 at the decision boundary and 0.99 at a margin of 1."""
    return 1 / (1 + np.exp(-math.log(99) * margin))
