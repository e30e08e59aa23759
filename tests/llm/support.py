"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th the ing er an on wh ed ly st ea ou".split(),
    "de": "sch ung ein ber ach keit en er ü ä pf tz".split(),
    "fr": "eau oi que é è ç elle aux ment le ou on".split(),
    "es": "ción ñ ado os ll rr ue ez í ó que mente".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two  words",
    "  leading and trailing  ",
    "no break   here  　 there\u0085 \n\nend\x1c \x00 nul",
    "ÉCOLE İstanbul ǅ straße 日本語 の テキスト 😀😀 don't I'll 's",
    "12345 67.89 ... !!! ### <b>&amp;</b> | $5 * 3%",
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
    "a <|endoftext|> b<|endoftext|>",
]

# Names that the operators use for output or temporary columns.
CLASHING_NAMES = (
    "doc row key key_id key_text tie origin start end length data anchor spans found size shard"
    " slot kept score n_words fingerprint root least repeat taken number name secrets hit_spans"
    " band_group own_0 _slice _far a.b"
).split()


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate deterministic synthetic text with twelve words per line."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def table(rows: Iterable[tuple], *extra_cols: str, key: str = "doc_id") -> pa.Table:
    """Build an Arrow table with an id column, a text column and any extra string columns."""
    schema = pa.schema(
        [(key, pa.int64()), *((name, pa.string()) for name in ("text", *extra_cols))]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str, key: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame with the same schema as `table` and at most three partitions."""
    return spark.createDataFrame(table(rows, *extra_cols, key=key)).coalesce(3)


def make_edge_case_rows(*texts: str) -> list[tuple]:
    """Build rows from `texts`, `EDGE_CASE_TEXTS` and one very long text.

    The result also includes null ids, a duplicate id and a duplicate row.
    """
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text("long", 40_000)]))
    rows += [
        (None, generate_text("no id", 80)),
        (None, None),
        (0, generate_text("same id", 70)),
    ]
    return rows + [(-7, generate_text("twice", 90))] * 2


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a column with the literal value `mine` for each name in `CLASHING_NAMES`."""
    return docs.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan has an operator that runs Python on the executors."""
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Arrow", "Pandas")
    )
