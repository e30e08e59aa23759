"""General-purpose DataFrame transformations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def move_to_front(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*map(quoted, [*columns, *other_cols]))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, this gets predicate pushdown."""
    return df.where(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union by name, appending `tag_col` with the key of each row's source DataFrame."""
    combined = union_by_name(
        df.withColumn(tag_col, F.lit(key)) for key, df in dfs.items()
    )
    return combined.select(
        *(quoted(name) for name in combined.columns if name != tag_col), tag_col
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type used for output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(quoted(name)).cast("double") for name in decimal_cols}
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"
