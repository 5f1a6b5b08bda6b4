"""USD to VND conversion at a fixed rate, the rate as of event time, or the rate known on arrival.

`rates` is always a DataFrame of valid rates, as returned by `decode.select_valid_rates`.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.times import ceil_to_minute, time_bucket_index
from cardlake.functions.transactions import vnd_amount
from cardlake.operators.frames import create_small_dataframe
from cardlake.operators.joins import broadcast_if_small
from cardlake.operators.ordered import running_max, with_running_aggregates
from cardlake.schemas import (
    DEFAULT_RATE,
    PAYMENT_CURRENCY,
    LOG_POSITION_COLUMNS,
    RATE_TYPE,
)
from cardlake.session import materialize

# Search the narrow block around the event first, so that few rows have to scan a large array.
_NARROW_BLOCK = timedelta(minutes=15)
_WIDE_BLOCK = timedelta(hours=6)


def convert_currency(tx: DataFrame, rate: Column | Decimal | int) -> DataFrame:
    """Set `exchange_rate` and `amount_vnd`, using the default rate where `rate` is null."""
    exchange_rate = F.coalesce(F.lit(rate), F.lit(DEFAULT_RATE)).cast(RATE_TYPE)
    return tx.withColumn("exchange_rate", exchange_rate).withColumn(
        "amount_vnd", vnd_amount()
    )


class LatestRate:
    """Track the USD rate with the highest log offset, regardless of quote time.

    The default rate applies until a USD rate is seen.
    """

    def __init__(self) -> None:
        self._rate = Decimal(DEFAULT_RATE)
        self._offset: int | None = None

    def update(self, rates: DataFrame) -> Decimal:
        """Refresh and return the latest rate, skipping files that contain only older offsets."""
        new_rates = filter_usd_rates(rates)
        if self._offset is not None:
            new_rates = new_rates.filter(F.col("log_offset") > self._offset)
        if (
            latest := new_rates.orderBy(F.desc("log_offset"))
            .select("rate", "log_offset")
            .first()
        ):
            self._rate, self._offset = latest
        return self._rate


def price_at_latest_rate(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Price all transactions at the latest rate."""
    return convert_currency(tx, LatestRate().update(rates))


def price_at_historical_rate(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Price each transaction at the latest rate quoted at or before its event time.

    Ties are broken by the highest log offset, which is added as `rate_offset`. Event times have
    minute precision, so the as-of lookup runs once per distinct minute rather than once per
    transaction, and the result is joined back to the transactions with an equi-join.
    """
    event_minutes = tx.select(F.col("event_ts").alias("minute")).distinct()
    timeline = (
        _prepare_usd_quotes(rates)
        .select("minute", "quote")
        .unionByName(event_minutes, allowMissingColumns=True)
        .groupBy("minute")
        .agg(F.max("quote").alias("quote"))
    )
    effective_rates = with_running_aggregates(
        timeline, [], ["minute"], in_force=running_max("quote")
    ).select(
        F.col("minute").alias("event_ts"),
        F.col("in_force.rate").alias("_rate"),
        F.col("in_force.log_offset").alias("rate_offset"),
    )
    priced = tx.join(broadcast_if_small(effective_rates), "event_ts", "left")
    return convert_currency(priced, F.col("_rate")).drop("_rate")


def price_batch_at_historical_rate(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Like `price_at_historical_rate`, for a batch of bounded size and any number of rates.

    Each quote is assigned to the next event minute of its day, or else the next midnight. This
    reduces the quotes to one per event minute and day, few enough to sort on the driver.
    """
    events = tx.filter("event_ts IS NOT NULL").selectExpr(
        "unix_seconds(event_ts) AS at",
        "unix_seconds(date_trunc('day', event_ts)) AS day",
    )
    quotes = _prepare_usd_quotes(rates).selectExpr(
        "quote",
        "unix_seconds(minute) AS start",
        "unix_seconds(date_trunc('day', minute)) AS day",
    )
    event_times_by_day = events.groupBy("day").agg(F.expr("collect_set(at) AS moments"))
    aligned_quotes = quotes.join(
        F.broadcast(event_times_by_day), "day", "left"
    ).selectExpr(
        "coalesce(array_min(filter(moments, at -> at >= start)), day + 86400) AS at",
        "quote",
    )
    timeline = (
        events.drop("day")
        .unionByName(aligned_quotes, allowMissingColumns=True)
        .groupBy("at")
        .agg(F.max("quote").dropFields("quoted_at"))
    )

    effective_rates, latest_quote = [], None
    for epoch_s, quote in sorted(timeline.collect()):
        if latest_quote := quote or latest_quote:
            effective_rates.append(
                (epoch_s * 1_000_000, latest_quote.rate, latest_quote.log_offset)
            )
    schema = f"event_ts timestamp, _rate {RATE_TYPE}, rate_offset bigint"
    lookup = create_small_dataframe(tx.sparkSession, effective_rates, schema).coalesce(
        1
    )
    priced = tx.join(F.broadcast(lookup), "event_ts", "left")
    return convert_currency(priced, F.col("_rate")).drop("_rate")


def price_as_of_arrival(messages: DataFrame, rates: DataFrame) -> DataFrame:
    """Like `price_at_historical_rate`, using only rates ingested at or before each message.

    This is a bitemporal as-of join on event time and ingestion time, split into two lookups. The
    first finds the minute in which the applicable quote took effect. The second takes a running
    maximum over that minute's quotes in ingestion order.
    """
    quotes = materialize(_prepare_usd_quotes(rates))
    messages_and_quotes = (
        materialize(_with_quoted_minute(messages, quotes))
        .withColumn("_is_message", F.lit(True))
        .unionByName(
            quotes.withColumn("_is_message", F.lit(False)), allowMissingColumns=True
        )
    )
    order_by = ["ingest_ts", "_is_message", *LOG_POSITION_COLUMNS]
    priced = (
        with_running_aggregates(
            messages_and_quotes, ["minute"], order_by, _best=running_max("quote")
        )
        .filter("_is_message")
        .select(
            *messages.columns, F.col("_best.log_offset").alias("rate_offset"), "_best"
        )
    )
    return convert_currency(priced, F.col("_best.rate")).drop("_best")


def filter_usd_rates(rates: DataFrame) -> DataFrame:
    """Filter rates to the payment currency."""
    return rates.filter(F.col("currency") == PAYMENT_CURRENCY)


def _prepare_usd_quotes(rates: DataFrame) -> DataFrame:
    """Return USD quotes with their first effective minute. A greater `quote` takes precedence."""
    return (
        filter_usd_rates(rates)
        .filter(F.col("quoted_at").isNotNull())
        .select(
            "ingest_ts",
            "log_offset",
            ceil_to_minute("quoted_at").alias("minute"),
            F.struct("quoted_at", "log_offset", "rate").alias("quote"),
        )
    )


def _with_quoted_minute(messages: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the latest `minute` at or before the event time that had a quote at ingestion time."""
    minutes = quotes.groupBy(F.col("minute").alias("at")).agg(
        F.min("ingest_ts").alias("known_at")
    )
    narrow_blocks = _build_time_blocks(minutes, _NARROW_BLOCK)
    wide_blocks = _build_time_blocks(minutes, _WIDE_BLOCK)
    event_block = time_bucket_index("event_ts", _WIDE_BLOCK)

    df = messages.withColumn("minute", F.lit(None))
    df = _lookup_quoted_minute(
        df, narrow_blocks, time_bucket_index("event_ts", _NARROW_BLOCK)
    )
    df = _lookup_quoted_minute(df, wide_blocks, event_block)

    # The index stays small: at most four entries per day, regardless of the number of quotes.
    block_index = wide_blocks.agg(
        F.collect_list(F.struct(F.col("block").alias("at"), "known_at"))
    )
    df = df.withColumns({"calendar": block_index.scalar(), "own_block": event_block})
    earlier_block = _latest_known_as_of("calendar", F.col("own_block") - 1)
    df = _lookup_quoted_minute(
        df, wide_blocks, F.when(F.col("own_block").isNotNull(), earlier_block)
    )
    return df.drop("calendar", "own_block")


def _build_time_blocks(minutes: DataFrame, width: timedelta) -> DataFrame:
    """Group quoted minutes into time blocks, each with its earliest ingestion time."""
    return broadcast_if_small(
        minutes.groupBy(time_bucket_index("at", width).alias("block")).agg(
            F.collect_list(F.struct("at", "known_at")).alias("minutes"),
            F.min("known_at").alias("known_at"),
        )
    )


def _lookup_quoted_minute(
    df: DataFrame, blocks: DataFrame, block_key: Column
) -> DataFrame:
    """Fill null `minute` values by searching the block that matches each row's `block_key`."""
    return (
        df.withColumn("block", F.when(F.col("minute").isNull(), block_key))
        .join(blocks.select("block", "minutes"), "block", "left")
        .withColumn(
            "minute",
            F.coalesce("minute", _latest_known_as_of("minutes", F.col("event_ts"))),
        )
        .drop("block", "minutes")
    )


def _latest_known_as_of(array_column: str, upper_bound: Column) -> Column:
    ingest_ts = F.col("ingest_ts")
    candidates = F.filter(
        array_column,
        lambda entry: (entry["at"] <= upper_bound) & (entry["known_at"] <= ingest_ts),
    )
    return F.array_max(candidates["at"])
