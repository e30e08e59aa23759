"""Reader for delimited text without a header.

Lines are split with Spark's regex functions rather than its CSV parser, which treats an unclosed
quote as data and supports only one null token.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.sources.files import get_metadata_columns

# Tokens that upstream systems use for null, in addition to an empty field.
NULL_TOKENS = ("NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line for `parse_delimited`. Large files are split."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def parse_delimited(
    files: DataFrame,
    columns: Sequence[str],
    delimiter: str = "|",
    null_words: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse each non-blank line into a row of untrimmed string fields named by `columns`.

    A double-quoted field may contain the delimiter and doubled quotes. Missing trailing fields
    are null. A line with too many fields or an unclosed quote is flagged in `problem`.
    """
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(f"Not usable as a delimiter: {delimiter!r}")
    escaped_delimiter = f"\\x{{{ord(delimiter):x}}}"
    field_pattern = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{escaped_delimiter}]*+'
    metadata_columns = get_metadata_columns(files)

    text = F.btrim("content", F.lit("\N{BYTE ORDER MARK}"))
    lines = files.select(
        *metadata_columns, F.explode(F.split(text, r"\r?\n")).alias("line")
    )
    lines = lines.where(F.btrim("line", F.lit(" \t\r".replace(delimiter, ""))) != "")

    terminated_line = F.concat("line", F.lit(delimiter))
    fields = F.regexp_extract_all(
        terminated_line, F.lit(f"\\G({field_pattern}){escaped_delimiter}"), 1
    )
    problem = F.when(
        ~terminated_line.rlike(f"\\A(?:{field_pattern}{escaped_delimiter})*+\\z"),
        "unclosed quote",
    ).when(F.size("fields") > len(columns), "too many fields")
    values = {
        name: _unquote(F.get("fields", index)) for index, name in enumerate(columns)
    }
    records = lines.withColumn("fields", fields).withColumns(
        {**values, "problem": problem}
    )
    return records.select(
        *metadata_columns,
        *(
            F.when(~F.col(name).isin("", *null_words), F.col(name)).alias(name)
            for name in columns
        ),
        "problem",
        F.when(F.col("problem").isNotNull(), F.col("line")).alias("raw"),
    )


def _unquote(field: Column) -> Column:
    pattern = f'(?s)\\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
    quoted_text, suffix = (F.regexp_extract(field, pattern, group) for group in (1, 2))
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
