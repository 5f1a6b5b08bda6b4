"""Behavioural feature extraction and standardisation for transactions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.transactions import (
    CHIP_VALUES,
    chip_flag,
    error_flag,
    hour_of_day,
)
from cardlake.operators.frames import where_computed
from cardlake.schemas import USD_TYPE
from cardlake.session import materialize

FEATURE_TYPES = {
    "amount_abs": USD_TYPE,
    "hour_of_day": "int",
    "chip": "int",
    "is_error": "int",
}
FEATURES = tuple(FEATURE_TYPES)


def with_features(tx: DataFrame, chip_values: Sequence[str] = CHIP_VALUES) -> DataFrame:
    """Add `FEATURES` to curated transactions, treating refunds as purchases of the same amount."""
    feature_exprs = (
        F.abs("amount_usd"),
        hour_of_day(),
        chip_flag(chip_values),
        error_flag(),
    )
    return tx.withColumns(dict(zip(FEATURES, feature_exprs)))


def drop_missing_features(df: DataFrame) -> DataFrame:
    """Drop rows with a null feature. The two flag features are never null."""
    return where_computed(df, F.isnotnull("amount_abs") & F.isnotnull("hour_of_day"))


def to_weighted_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct feature vectors, each with its row count as `weight`.

    Combinations of amount, hour and flags have limited cardinality, so a fit scans the
    transactions once and then iterates over far fewer points.
    """
    return materialize(df.groupBy(*columns).agg(F.count("*").alias("weight")))


def weighted_sums(columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the total weight, then each column's weighted sum."""
    return [F.sum("weight"), *(F.expr(f"sum({name} * weight)") for name in columns)]


def means_from_sums(total_weight: int, sums: Sequence) -> list[float]:
    """Compute weighted means from the result of `weighted_sums`."""
    return [float(Fraction(weighted_sum) / total_weight) for weighted_sum in sums]


@dataclass(frozen=True)
class Scaling:
    """Per-column means and population standard deviations. A constant column scales to 0."""

    columns: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, points: DataFrame) -> "Scaling":
        """Fit on weighted points. Decimal sums make the result independent of row order."""
        columns = [name for name in points.columns if name != "weight"]
        spans = F.array(
            *[(F.max(name) - F.min(name)).cast("double") for name in columns]
        )
        spans, total_weight, *sums = points.agg(spans, *weighted_sums(columns)).first()
        if not total_weight:
            return cls(columns, [0.0] * len(columns), [0.0] * len(columns))

        means = means_from_sums(total_weight, sums)
        # Scaling by the range bounds each square by 1, leaving more digits for the fractional part.
        scaled_exprs = cls(columns, means, spans).expressions()
        sq_sums = points.selectExpr(
            *[
                f"sum(cast(pow({expr}, 2) * weight AS decimal(38,22)))"
                for expr in scaled_exprs
            ]
        ).first()
        deviations = [
            span * math.sqrt(sq_sum / total_weight)
            for span, sq_sum in zip(spans, sq_sums)
        ]
        return cls(columns, means, deviations)

    def expressions(self) -> list[str]:
        """Return a SQL expression for each standardised column."""
        return [
            (
                f"(double({name}) - {mean!r}D) / {deviation!r}D"
                if deviation
                else f"0D * abs({name})"
            )
            for name, mean, deviation in zip(self.columns, self.means, self.deviations)
        ]

    def apply(self, vector: Sequence[float]) -> list[float]:
        """Standardise one vector."""
        return [
            (float(value) - mean) / deviation if deviation else 0.0
            for value, mean, deviation in zip(vector, self.means, self.deviations)
        ]
