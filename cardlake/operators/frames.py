"""General-purpose DataFrame helpers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StringType, StructType

from cardlake.functions.values import null_if_empty


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that uses it, which would re-parse a
    document for each predicate. It never inlines the output of a generator.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed columns without predicate pushdown repeating the parsing."""
    return with_computed(df, _wanted=condition).where("_wanted").drop("_wanted")


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: null_if_empty(name) for name in string_cols})


def format_output(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` (all by default) and cast decimals to doubles for client output."""
    df = df.select(*columns) if columns else df
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, via Arrow to avoid a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top `n` rows in a total order, numbered by `rank_no`. Each task keeps only `n`."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank_no"), "*")


def forward_fill_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Forward-fill missing dates in each series, given at most one row per key and day.

    `is_filled` marks the added rows. A series is not extended past its last date.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    n_missing = F.coalesce(F.datediff(next_date, date_col) - 1, F.lit(0))
    return (
        daily_df.withColumn("_missing", n_missing)
        .withColumn("_step", F.explode(F.sequence(F.lit(0), "_missing")))
        .withColumns(
            {date_col: F.date_add(date_col, "_step"), "is_filled": F.col("_step") > 0}
        )
        .drop("_missing", "_step")
    )
