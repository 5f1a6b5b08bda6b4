"""Spending and fraud by city and state. Locations are not normalized; null is its own group."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardlake.functions.measures import fraud_aggregates, n_fraud, n_tx, total
from cardlake.functions.values import known
from cardlake.operators.curate import filter_with_event_time
from cardlake.operators.dedup import deduplicate_transactions
from cardlake.operators.frames import forward_fill_days, top_n_rows
from cardlake.session import materialize

_LOCATION_COLUMNS = ("merchant_state", "merchant_city")


def top_cities_by_value(tx: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` cities by net USD amount."""
    city_stats = tx.groupBy(*_LOCATION_COLUMNS).agg(
        n_tx(),
        total("amount_usd").alias("total_usd"),
        total("amount_vnd").alias("total_vnd"),
    )
    return top_n_rows(
        city_stats, n, F.desc("total_usd"), *map(F.asc_nulls_last, _LOCATION_COLUMNS)
    )


def fraud_rate_by_geo(tx: DataFrame) -> DataFrame:
    """Compute the fraud rate per city, per state and overall.

    `geo_level` distinguishes subtotal rows from null locations.
    """
    geo_level = (
        F.when(F.grouping("merchant_state") == 1, "all")
        .when(F.grouping("merchant_city") == 1, "state")
        .otherwise("city")
    )
    return (
        tx.rollup(*_LOCATION_COLUMNS)
        .agg(geo_level.alias("geo_level"), *fraud_aggregates())
        .select("geo_level", *_LOCATION_COLUMNS, "n_tx", "n_fraud", "fraud_rate")
    )


def fraud_hotspots(tx: DataFrame, min_tx: int = 20, min_z: float = 3.0) -> DataFrame:
    """Find cities and merchants at least `min_z` standard errors above the overall fraud rate."""
    hotspot_type = (
        F.when(F.grouping("merchant_city") == 0, "city")
        .when(F.grouping("merchant_name") == 0, "merchant")
        .otherwise("all")
    )
    group_stats = materialize(
        deduplicate_transactions(tx, *_LOCATION_COLUMNS, "merchant_name", "is_fraud")
        .groupingSets(
            [list(_LOCATION_COLUMNS), ["merchant_name"], []],
            *_LOCATION_COLUMNS,
            "merchant_name"
        )
        .agg(hotspot_type.alias("hotspot_type"), *fraud_aggregates())
        .filter((F.col("n_tx") >= min_tx) | (F.col("hotspot_type") == "all"))
    )
    overall_row = group_stats.filter(F.col("hotspot_type") == "all").first()
    total_tx, total_fraud = (
        (float(overall_row.n_tx), float(overall_row.n_fraud))
        if overall_row
        else (0.0, 0.0)
    )

    # One-proportion z-score, (rate - p) / sqrt(p (1 - p) / n), rearranged to use whole-number terms.
    z_score = F.try_divide(
        F.col("n_fraud") * total_tx - F.col("n_tx") * total_fraud,
        F.sqrt(F.col("n_tx") * (total_fraud * (total_tx - total_fraud))),
    )
    return group_stats.select(
        "hotspot_type",
        "merchant_state",
        F.coalesce("merchant_city", "merchant_name").alias("hotspot_name"),
        "n_tx",
        "n_fraud",
        "fraud_rate",
        z_score.alias("z_score"),
    ).filter(known("hotspot_name") & (F.col("z_score") >= min_z))


def rolling_fraud_by_state(tx: DataFrame) -> DataFrame:
    """Compute each state's rolling 7-day fraud rate and a baseline over the preceding 28 days."""
    daily_stats = (
        filter_with_event_time(tx)
        .groupBy("merchant_state", "event_day")
        .agg(n_tx(), n_fraud())
    )
    state_window = Window.partitionBy("merchant_state").orderBy("event_day")
    week_window = state_window.rowsBetween(-6, 0)
    baseline_window = state_window.rowsBetween(-34, -7)

    def rolling_sum(column: str, window: WindowSpec) -> Column:
        return F.sum(F.when(F.col("is_filled"), 0).otherwise(F.col(column))).over(
            window
        )

    def rolling_rate(window: WindowSpec) -> Column:
        return F.try_divide(rolling_sum("n_fraud", window), rolling_sum("n_tx", window))

    return forward_fill_days(daily_stats, ["merchant_state"], "event_day").select(
        "merchant_state",
        "event_day",
        rolling_sum("n_tx", week_window).alias("n_tx_7d"),
        rolling_sum("n_fraud", week_window).alias("n_fraud_7d"),
        rolling_rate(week_window).alias("rate_7d"),
        rolling_rate(baseline_window).alias("baseline_rate"),
    )
