"""Entry points that run each report against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.frames import format_output
from cardlake.reports import (
    cards,
    dashboard,
    estimates,
    fraud,
    merchants,
    places,
    users,
    volume,
)
from cardlake.session import generate_unique_name, create_workspace
from cardlake.sources.stored import StoredTable
from cardlake.sources.tables import read_export_transactions, read_lake_transactions


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total amount per hour of day."""
    return format_output(volume.volume_by_hour(read_lake_transactions(spark, data_dir)))


def abnormal_time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours of the day with unusually high or low transaction volume."""
    return volume.abnormal_time_slots(read_lake_transactions(spark, data_dir))


def abnormal_calendar_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual calendar hours with a spike or drop in transaction volume."""
    return volume.abnormal_calendar_hours(read_lake_transactions(spark, data_dir))


def weekday_weekend_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly volume, spending and fraud between weekdays and weekends."""
    return volume.weekday_weekend_pattern(read_lake_transactions(spark, data_dir))


def large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the largest 1% of purchases by location and time of day."""
    return format_output(
        volume.large_transactions(read_lake_transactions(spark, data_dir))
    )


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per hour of day."""
    return fraud.fraud_by_hour(read_lake_transactions(spark, data_dir))


def fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate and fraud loss by day, month and year."""
    return format_output(fraud.fraud_trend(read_lake_transactions(spark, data_dir)))


def fraud_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud losses per month and overall."""
    return format_output(fraud.fraud_loss(read_lake_transactions(spark, data_dir)))


def fraud_loss_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's fraud loss before and after refunds."""
    return format_output(
        fraud.fraud_loss_after_refunds(read_lake_transactions(spark, data_dir))
    )


def fraud_by_category_and_chip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by merchant category and card entry mode, which only the export provides."""
    return format_output(
        fraud.fraud_by_category_and_chip(read_export_transactions(spark, data_dir))
    )


def fraud_by_error_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate for each terminal error type in the export."""
    return fraud.fraud_by_error_type(read_export_transactions(spark, data_dir))


def top_cities_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cities by total spend."""
    return format_output(
        places.top_cities_by_value(read_lake_transactions(spark, data_dir))
    )


def fraud_rate_by_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per city, per state and overall."""
    return places.fraud_rate_by_geo(read_lake_transactions(spark, data_dir))


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities and merchants with a fraud rate significantly above the overall rate."""
    return places.fraud_hotspots(read_lake_transactions(spark, data_dir))


def rolling_fraud_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's rolling 7-day fraud rate with the preceding 28 days to show spikes."""
    return places.rolling_fraud_by_state(read_lake_transactions(spark, data_dir))


def risky_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 merchants by fraud rate."""
    return format_output(
        merchants.risky_merchants(read_lake_transactions(spark, data_dir))
    )


def top_merchants_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top 5 merchants by transaction count and top 5 by value."""
    return format_output(
        merchants.top_merchants_by_state(read_lake_transactions(spark, data_dir))
    )


def merchants_before_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where multiple cards were used in the 30 days before their first fraud."""
    return merchants.merchants_before_fraud(read_lake_transactions(spark, data_dir))


def fraud_linked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users and merchants linked by repeated fraud into connected components."""
    return merchants.fraud_linked_groups(read_lake_transactions(spark, data_dir))


def risky_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by fraud rate."""
    return users.risky_users(read_lake_transactions(spark, data_dir))


def consecutive_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more transactions by one user with gaps of at most one hour."""
    return format_output(
        users.consecutive_transactions(read_lake_transactions(spark, data_dir))
    )


def suspicious_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a watchlist of users with transaction runs, ranked by longest run."""
    return users.suspicious_users(read_lake_transactions(spark, data_dir))


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that are unusually large relative to the user's purchase history."""
    return format_output(users.unusual_amounts(read_lake_transactions(spark, data_dir)))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending, error and fraud metrics for each user in the export."""
    return format_output(users.user_profiles(read_export_transactions(spark, data_dir)))


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card velocity over the trailing hour and day for each transaction."""
    return format_output(cards.card_velocity(read_lake_transactions(spark, data_dir)))


def rapid_place_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards used in two different states within an hour."""
    return cards.rapid_place_changes(read_lake_transactions(spark, data_dir))


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day, then estimate active cards and merchants from the sketches."""
    sketch_table = StoredTable(spark, create_workspace(spark))
    sketch_table.replace(
        estimates.daily_activity_sketches(read_lake_transactions(spark, data_dir))
    )
    return estimates.estimate_active_cards(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase amounts per state and label."""
    return format_output(
        estimates.amount_quantiles(read_lake_transactions(spark, data_dir))
    )


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the detail page sample: all fraud rows and a weighted 5% of the rest."""
    sample_table = StoredTable(spark, create_workspace(spark))
    sample_table.replace(
        estimates.weighted_sample(read_lake_transactions(spark, data_dir))
    )
    return format_output(sample_table.read())


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard's six summaries and their views, and read them back."""
    tx = read_lake_transactions(spark, data_dir)
    return format_output(
        dashboard.refresh_dashboard(
            tx, create_workspace(spark), generate_unique_name("dashboard")
        )
    )


def update_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary incrementally, with one load per `written_at` month."""
    tx = read_lake_transactions(spark, data_dir)
    summary = dashboard.DailySummary(spark, create_workspace(spark))
    months = tx.select(F.trunc("written_at", "month")).distinct().collect()
    for month in sorted(row[0].isoformat() for row in months):
        start = F.to_timestamp(F.lit(month))
        end = F.timestamp_add("month", F.lit(1), start)
        summary.add_load(
            month, tx.filter((tx.written_at >= start) & (tx.written_at < end))
        )
    return format_output(summary.read())
