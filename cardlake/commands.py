"""Entry points for batch and streaming jobs, parameterized by paths and settings.

A topic is a directory or `kafka://servers/name`. An export is a Parquet table, or CSV if its path
ends in `.csv`. Reports and models read either the CSV lake or the faster typed lake. A `period`
such as "2024-02-01/2024-02-07" limits a job to that date range. Set `splittable` only if a CSV
export has no multiline fields; it lets multiple tasks read one large file in parallel.

A streaming job processes the available input and stops, unless given a trigger `interval` such as
"10 seconds". When restarted with the same paths, it resumes from its checkpoint.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardlake.definitions import discover_queries
from cardlake.functions.markup import HTML_RATE_CELL
from cardlake.functions.times import Period
from cardlake.functions.transactions import CHIP_VALUES
from cardlake.lake import maintenance
from cardlake.models import segments
from cardlake.models.fraud_score import Scorecard
from cardlake.models.kmeans import MAX_PASSES
from cardlake.operators.curate import curate
from cardlake.plans.platform import Platform
from cardlake.quality.screening import validate_export
from cardlake.rates.feed import RateFeed
from cardlake.rates.log import LatestRates, RateLog
from cardlake.reports import cards, estimates, fraud, merchants, places, users, volume
from cardlake.reports.dashboard import refresh_dashboard
from cardlake.sources.catalog import ServingTable
from cardlake.sources.files import stream_delivered_files, read_transactions_csv
from cardlake.sources.lake import Lake
from cardlake.sources.stored import StoredTable
from cardlake.sources.tables import stream_parquet
from cardlake.sources.topics import BULK_MAX_PER_BATCH, MAX_PER_BATCH, open_topic
from cardlake.streaming import alerts, counters
from cardlake.streaming.export import PART_BYTES, ExportPublisher
from cardlake.streaming.ingest import TopicArchive, TransactionIngest
from cardlake.streaming.publish import FilePublisher
from cardlake.streaming.repeats import RepeatFilter
from cardlake.streaming.scoring import FraudScoring

STREAM_CONSUMERS = {
    "archive": TopicArchive,
    "consecutive-runs": alerts.ConsecutiveRuns,
    "deduplicate": RepeatFilter,
    "heavy-merchants": counters.HeavyMerchants,
    "hourly-fraud": counters.HourlyFraud,
    "latest-rates": LatestRates,
    "merchant-risk": counters.MerchantRisk,
    "use-after-fraud": alerts.UseAfterFraud,
    "volume-alerts": alerts.VolumeAlerts,
}

LAKE_REPORTS = (
    cards.card_velocity,
    cards.rapid_place_changes,
    estimates.amount_quantiles,
    estimates.weighted_sample,
    fraud.fraud_by_hour,
    fraud.fraud_loss,
    fraud.fraud_loss_after_refunds,
    fraud.fraud_trend,
    merchants.fraud_linked_groups,
    merchants.merchants_before_fraud,
    merchants.risky_merchants,
    merchants.top_merchants_by_state,
    places.fraud_hotspots,
    places.fraud_rate_by_geo,
    places.rolling_fraud_by_state,
    places.top_cities_by_value,
    users.consecutive_transactions,
    users.risky_users,
    users.suspicious_users,
    users.unusual_amounts,
    volume.abnormal_calendar_hours,
    volume.abnormal_time_slots,
    volume.large_transactions,
    volume.volume_by_hour,
    volume.weekday_weekend_pattern,
)


def publish_files(
    spark: SparkSession,
    files: str,
    sink: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Publish all records from CSV files in a landing directory to the transaction topic."""
    publisher = FilePublisher(open_topic(spark, sink), progress)
    publisher.start(stream_delivered_files(spark, files), interval).awaitTermination()


def publish_export(
    spark: SparkSession,
    export: str,
    sink: str,
    progress: str,
    part_bytes: int = PART_BYTES,
) -> None:
    """Publish all records from a CSV file of any size to the transaction topic in chunks."""
    ExportPublisher(open_topic(spark, sink), progress, part_bytes).run(export)


def publish_rates(
    spark: SparkSession,
    polls: str,
    sink: str,
    progress: str,
    rate_cell: int = HTML_RATE_CELL,
    interval: str | None = None,
) -> None:
    """Publish the USD exchange rate from each document in the polls table to the rate topic."""
    feed = RateFeed(open_topic(spark, sink), progress, rate_cell=rate_cell)
    feed.start(stream_parquet(spark, polls, "rate_polls"), interval).awaitTermination()


def follow_rates(
    spark: SparkSession, source: str, rates: str, interval: str | None = None
) -> None:
    """Maintain the table of valid exchange rates used by the ingest and backfill jobs."""
    messages_df = open_topic(spark, source).stream(BULK_MAX_PER_BATCH)
    RateLog(spark, rates).start(messages_df, interval).awaitTermination()


def ingest(
    spark: SparkSession,
    source: str,
    lake: str,
    progress: str,
    rates: str,
    max_per_batch: int = MAX_PER_BATCH,
    historical: bool = False,
    repeat_horizon: str | None = None,
    interval: str | None = None,
) -> None:
    """Ingest the transaction topic into a cleaned, currency-converted and deduplicated CSV lake."""
    rate_log = RateLog(spark, rates)
    job = TransactionIngest(
        Lake(spark, lake), progress, rate_log, historical, repeat_horizon
    )
    job.start(
        open_topic(spark, source).stream(max_per_batch), interval
    ).awaitTermination()


def watch(
    spark: SparkSession,
    job: str,
    source: str,
    path: str,
    max_per_batch: int = MAX_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Run the named stream consumer, such as a counter or alert job, on a topic."""
    consumer = _resolve_choice(STREAM_CONSUMERS, job)(spark, path)
    consumer.start(
        open_topic(spark, source).stream(max_per_batch), interval
    ).awaitTermination()
    return consumer.read()


def refresh(spark: SparkSession, lake: str, table: str, view: str) -> int:
    """Make the lake's new partitions and files visible to SQL clients and return its row count."""
    serving_table = ServingTable(Lake(spark, lake), table, view)
    serving_table.define()
    serving_table.refresh()
    return serving_table.row_count()


def dashboard(
    spark: SparkSession, lake: str, reports: str, view_prefix: str = "dashboard"
) -> DataFrame:
    """Rebuild the dashboard's summary tables from the lake."""
    return refresh_dashboard(_read_lake(spark, lake), reports, view_prefix)


def report(spark: SparkSession, name: str, lake: str, output: str) -> DataFrame:
    """Run the named report on the lake and overwrite its previous output."""
    build_report = _resolve_choice({func.__name__: func for func in LAKE_REPORTS}, name)
    output_table = StoredTable(spark, output)
    output_table.replace(build_report(_read_lake(spark, lake)))
    return output_table.read()


def validate(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Split a Parquet export with row IDs into accepted and quarantined rows, and count them."""
    return (
        validate_export(spark.read.parquet(export), output).groupBy("reasons").count()
    )


def backfill(
    spark: SparkSession,
    export: str,
    rates: str,
    typed_lake: str,
    splittable: bool = False,
) -> None:
    """Load an export into the typed lake, using exchange rates as of event time."""
    lake = maintenance.get_typed_lake(spark, typed_lake)
    export_df = _read_export(spark, export, splittable)
    maintenance.backfill(export_df, RateLog(spark, rates).read(), lake)


def compact(
    spark: SparkSession, lake: str, typed_lake: str, period: str | None = None
) -> None:
    """Compact the CSV lake's small files into a few Parquet files per day in the typed lake."""
    target = maintenance.get_typed_lake(spark, typed_lake)
    maintenance.compact(Lake(spark, lake), target, _parse_period(period))


def deduplicate(
    spark: SparkSession, typed_lake: str, period: str | None = None
) -> None:
    """Remove duplicate transactions from the typed lake."""
    maintenance.deduplicate(
        maintenance.get_typed_lake(spark, typed_lake), _parse_period(period)
    )


def restate(
    spark: SparkSession, typed_lake: str, rates: str, period: str | None = None
) -> None:
    """Reprice the typed lake using exchange rates as of event time."""
    lake = maintenance.get_typed_lake(spark, typed_lake)
    days = _parse_period(period).days() if period else None
    maintenance.restate(lake.read(days), RateLog(spark, rates).read(), lake)


def segment(
    spark: SparkSession,
    export: str,
    output: str,
    k: int = segments.N_SEGMENTS,
    chip_values: str = ",".join(CHIP_VALUES),
    max_passes: int = MAX_PASSES,
    splittable: bool = False,
) -> str:
    """Cluster an export's transactions into behavioural segments and return the CSV output path."""
    tx_df = curate(_read_export(spark, export, splittable))
    model = segments.fit_segments(
        tx_df, k, chip_values=chip_values.split(","), max_passes=max_passes
    )
    return segments.export_segments(tx_df, output, model).folder.path


def learn_fraud_score(spark: SparkSession, lake: str, model: str) -> None:
    """Train a fraud scorecard on the lake's labels and save it to a new directory."""
    Scorecard.fit(_read_lake(spark, lake)).save(spark, model)


def score_fraud(
    spark: SparkSession,
    source: str,
    model: str,
    path: str,
    max_per_batch: int = MAX_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Predict a fraud probability for each message in the transaction topic using a saved model."""
    job = FraudScoring(spark, path, model)
    job.start(
        open_topic(spark, source).stream(max_per_batch), interval
    ).awaitTermination()
    return job.read()


def daily_fraud(
    spark: SparkSession,
    files: str,
    polls: str,
    path: str,
    table: str,
    view: str,
    rate_cell: int = HTML_RATE_CELL,
) -> DataFrame:
    """Run the pipeline end to end, from delivered files and rate polls to daily fraud metrics."""
    platform = Platform(spark, path, table, view, rate_cell)
    platform.load(
        stream_delivered_files(spark, files), stream_parquet(spark, polls, "rate_polls")
    )
    return platform.daily_fraud()


def serve(
    spark: SparkSession,
    source: str,
    polls: str,
    path: str,
    table: str,
    view: str,
    max_per_batch: int = MAX_PER_BATCH,
    refresh_minutes: int = 10,
    rate_cell: int = HTML_RATE_CELL,
    interval: str | None = None,
) -> None:
    """Run the rate feed, ingestion and view refresh concurrently."""
    Platform(spark, path, table, view, rate_cell).serve(
        open_topic(spark, source).stream(max_per_batch),
        stream_parquet(spark, polls, "rate_polls"),
        interval,
        timedelta(minutes=refresh_minutes),
    )


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on the tables in a data directory."""
    return _resolve_choice(discover_queries(), name)(spark, data_dir)


def _parse_period(text: str | None) -> Period | None:
    return Period(*map(date.fromisoformat, text.split("/"))) if text else None


def _read_lake(spark: SparkSession, path: str) -> DataFrame:
    typed_lake = maintenance.get_typed_lake(spark, path)
    return typed_lake.read() if typed_lake.exists() else Lake(spark, path).read()


def _read_export(spark: SparkSession, path: str, splittable: bool) -> DataFrame:
    if path.endswith(".csv"):
        return read_transactions_csv(spark, path, multi_line=not splittable)
    return spark.read.parquet(path)


def _resolve_choice[Choice](choices: dict[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise ValueError(f"{name} is none of: {', '.join(sorted(choices))}.")
    return choices[name]
