"""Running aggregates, streaks and exact quantiles over groups of any size.

A window sorts each group in one task, which fails when the data is skewed towards one currency,
card or merchant. Here rows are range-partitioned by (group, order) into evenly sized slices, so a
large group spans many slices. Each slice is aggregated independently and then merged with a
one-row summary (the carry) of the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.values import as_column
from cardlake.operators.joins import null_safe_join
from cardlake.session import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate from a group's first row to offset `last_row` (0 is the current row)."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    last_row: int


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a cumulative sum up to and including the current row."""
    return RunningAggregate(as_column(value), F.sum, _null_safe_add, Window.currentRow)


def group_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the whole group."""
    return RunningAggregate(
        as_column(value), F.sum, _null_safe_add, Window.unboundedFollowing
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a cumulative maximum up to and including the current row, ignoring nulls."""
    return RunningAggregate(as_column(value), F.max, F.greatest, Window.currentRow)


def max_before(value: Column | str) -> RunningAggregate:
    """Define a maximum over the preceding rows, ignoring nulls.

    For a struct whose leading fields are the ordering columns, this is the most recent value.
    """
    return RunningAggregate(as_column(value), F.max, F.greatest, -1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group of `keys`. `order_by` must be ascending and have no ties."""
    return _scan_slices(_slice(df, keys, order_by), keys, order_by, aggregates).drop(
        _SLICE_COLUMN
    )


def collapse_streaks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse consecutive rows in a group that have the same `value_col` (gaps and islands).

    Return one row per streak with the keys, `n_rows`, and three input rows as structs: the streak's
    `first_row`, and the adjacent `row_before` and `row_after`, which are null at group boundaries.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    sliced = _slice(df, keys, order_by).withColumn(
        "row", F.struct(*order_by, *other_cols)
    )
    lagged = _scan_slices(sliced, keys, order_by, {"row_before": max_before("row")})
    is_start = F.col("row_before").isNull() | ~F.col("row_before")[
        value_col
    ].eqNullSafe(F.col(value_col))
    numbered = _scan_slices(
        materialize(lagged),
        keys,
        order_by,
        {"streak": running_sum(is_start.cast("int"))},
    )

    # Also emit each streak's first row into the previous streak, where it becomes `row_after`.
    streak_offsets = F.when(is_start, F.lit([0, 1])).otherwise(F.lit([0]))
    in_streak = F.col("back") == 0
    return (
        numbered.withColumn("back", F.explode(streak_offsets))
        .groupBy(*keys, (F.col("streak") - F.col("back")).alias("streak"))
        .agg(
            F.count_if(in_streak).alias("n_rows"),
            F.max(F.when(in_streak & is_start, F.col("row"))).alias("first_row"),
            F.max(F.when(in_streak & is_start, F.col("row_before"))).alias(
                "row_before"
            ),
            F.max(F.when(~in_streak, F.col("row"))).alias("row_after"),
        )
        .filter(F.col("n_rows") > 0)
        .drop("streak")
    )


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantile: Fraction,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's smallest `value_col` whose cumulative proportion is at least `quantile`.

    Nulls are ignored, and groups with only nulls are omitted. `weight` optionally names a column
    of frequency weights.
    """
    if not 0 < quantile <= 1:
        raise ValueError(
            f"A quantile needs a share above 0 and up to 1, not {quantile}."
        )
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg((F.sum(weight) if weight else F.count("*")).alias("n"))
    )
    ranked = with_running_aggregates(
        histogram, keys, [value_col], seen=running_sum("n"), n_all=group_sum("n")
    )

    def reaches_quantile(count: Column) -> Column:
        return count * quantile.denominator >= F.col("n_all") * quantile.numerator

    running_count = F.col("seen")
    is_quantile = reaches_quantile(running_count) & ~reaches_quantile(
        running_count - F.col("n")
    )
    return ranked.filter(is_quantile).select(*keys, value_col)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep them stable across reads.
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))


def _scan_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    slice_window = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order_by)
    local_cols, merged_cols = {}, {}
    for name, agg in aggregates.items():
        frame = slice_window.rowsBetween(Window.unboundedPreceding, agg.last_row)
        local_cols[name] = agg.fold(agg.value).over(frame)
        merged_cols[name] = agg.merge(F.col(name), F.col(_carry_column_name(name)))

    # Only a slice's first and last groups can span slices, so broadcast at most two rows per slice.
    carries = F.broadcast(_compute_slice_carries(sliced, keys, aggregates))
    joined = null_safe_join(
        sliced.withColumns(local_cols), carries, [_SLICE_COLUMN, *keys], "left"
    )
    return joined.withColumns(merged_cols).drop(*map(_carry_column_name, aggregates))


def _compute_slice_carries(
    sliced: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For groups that span multiple slices, compute each slice's carry from the other slices."""
    summaries = sliced.groupBy(_SLICE_COLUMN, *keys).agg(
        *[agg.fold(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.orderBy(F.desc(_SLICE_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )

    carry_cols = []
    for name, agg in aggregates.items():
        carry = agg.fold(F.col(name)).over(preceding)
        if agg.last_row == Window.unboundedFollowing:
            carry = agg.merge(carry, agg.fold(F.col(name)).over(following))
        carry_cols.append(carry.alias(_carry_column_name(name)))
    adjacent_slice = F.coalesce(
        F.lag(_SLICE_COLUMN).over(window), F.lead(_SLICE_COLUMN).over(window)
    )
    return (
        summaries.select(
            _SLICE_COLUMN, *keys, *carry_cols, adjacent_slice.alias("_neighbour")
        )
        .filter(F.col("_neighbour").isNotNull())
        .drop("_neighbour")
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
