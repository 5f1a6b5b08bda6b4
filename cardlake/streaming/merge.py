"""Jobs that merge the live stream with historical data.

The historical data does not distinguish empty strings from nulls, so both jobs also normalize
empty strings in the stream to null before comparing keys.
"""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.measures import if_fraud, n_fraud, total, totals
from cardlake.functions.transactions import fraud_flag, vnd_amount
from cardlake.operators.curate import curate, filter_with_event_time, with_event_columns
from cardlake.operators.decode import decode_valid_transactions
from cardlake.operators.dedup import (
    deduplicate_keys,
    deduplicate_transactions,
    key_hash,
    split_match_candidates,
    split_duplicate_candidates,
)
from cardlake.operators.frames import empty_text_as_null
from cardlake.operators.joins import broadcast_if_small, null_safe_join
from cardlake.operators.pricing import convert_currency
from cardlake.rates.source import RateSource
from cardlake.schemas import ARRIVAL_ORDER, TRANSACTION_KEY, build_schema
from cardlake.session import materialize, spill_to_parquet
from cardlake.streaming.job import StreamJob

_DATED_KEY = (*TRANSACTION_KEY, "event_day")
_DETAIL_COLUMNS = (
    "year_text",
    "month_text",
    "day_text",
    "merchant_city",
    "merchant_state",
    "zip",
)
_DAILY_TOTAL_COLUMNS = ("n_history", "n_live", "n_fraud", "total_usd", "fraud_usd")

# Daily partitions with at most this many rows are rewritten on every change.
SMALL_DAY_ROWS = 1_000


class LakeUpsertJob(StreamJob):
    """Upserts the stream into a deduplicated lake, rewriting only the changed daily partitions.

    The latest message for each transaction takes precedence. Historical transactions only have
    their fraud label updated; new ones take all fields from it and use the latest exchange rate.

    Late labels affect most partitions in every batch. To avoid rewriting the whole lake each time,
    messages for a large partition are buffered in `pending` until they reach half its row count or
    `settle` is called, which `run` does on completion. `read` always includes pending messages.
    """

    def __init__(self, spark: SparkSession, path: str, rates: RateSource):
        super().__init__(spark, path)
        self.rates = rates
        schema = build_schema(
            *_DATED_KEY,
            *_DETAIL_COLUMNS,
            "exchange_rate",
            "fraud_label",
            *ARRIVAL_ORDER,
            from_history="boolean",
            first_label="string",
        )
        self.lake = self.table("lake", schema, partition_by="event_day")
        self.pending = self.table("pending", schema, partition_by="event_day")

    def load_history(self, history: DataFrame) -> None:
        """Bootstrap the lake from historical rows, unless it already exists."""
        if self.lake.exists():
            return
        candidates, unique_tx = split_duplicate_candidates(
            with_event_columns(empty_text_as_null(history))
        )
        lineage_columns = {
            "from_history": F.lit(True),
            "first_label": F.col("fraud_label"),
        }
        lineage_columns |= dict.fromkeys(ARRIVAL_ORDER, F.lit(None))
        deduplicated_tx = deduplicate_transactions(candidates)
        self.lake.fill(
            unique_tx.withColumns(lineage_columns),
            deduplicated_tx.withColumns(lineage_columns),
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        tx = curate(empty_text_as_null(decode_valid_transactions(source)))
        return tx.select(*_DATED_KEY, *_DETAIL_COLUMNS, "fraud_label", *ARRIVAL_ORDER)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.pending.has(batch_id):
            return
        updates = (
            convert_currency(batch_df, self.rates.latest())
            .drop("amount_vnd")
            .withColumns(
                {
                    "from_history": F.lit(False),
                    "first_label": F.lit(None).cast("string"),
                }
            )
        )
        days_to_merge = self._due_days(updates)
        should_merge = self.lake.is_in(days_to_merge)
        if days_to_merge:
            updates_to_merge = updates.filter(should_merge).unionByName(
                self.pending.read(days_to_merge)
            )
            self._rewrite(days_to_merge, updates_to_merge, arrange=True)
        self.pending.append(
            updates.filter(~should_merge), batch_id, clearing=days_to_merge
        )

    def run(self, source: DataFrame) -> Self:
        """Process all available input, then flush pending messages to the lake."""
        super().run(source)
        self.settle()
        return self

    def settle(self) -> None:
        """Flush all pending messages to their daily partitions. The job must not be running."""
        pending_updates = self.pending.read()
        if days := self.pending.partitions_of(pending_updates):
            self._rewrite(days, pending_updates, arrange=False)
            self.pending.replace(pending_updates.limit(0))

    def read(self) -> DataFrame:
        """Return the lake with each row's `outcome`: inserted, relabelled or unchanged."""
        outcome = (
            F.when(~F.col("from_history"), "inserted")
            .when(F.col("fraud_label").eqNullSafe(F.col("first_label")), "unchanged")
            .otherwise("relabelled")
        )
        derived_columns = {
            "is_fraud": fraud_flag(),
            "amount_vnd": vnd_amount(),
            "outcome": outcome,
        }
        tx = self.lake.read()
        if self.pending.files():
            pending_updates = self.pending.read()
            candidates, unmatched = split_match_candidates(tx, pending_updates)
            tx = unmatched.unionByName(
                _merge_transactions(candidates, pending_updates).drop("is_changed")
            )
        return tx.withColumns(derived_columns).drop("from_history", "first_label")

    def _due_days(self, updates: DataFrame) -> set[str]:
        """Return affected days that are small or have enough updates to justify a rewrite."""
        batch_counts = self.lake.partition_sizes(updates)
        update_counts = batch_counts + self.pending.partition_sizes(
            self.pending.read(batch_counts)
        )
        lake_counts = self.lake.partition_sizes(self.lake.read(batch_counts))
        return {
            day
            for day in batch_counts
            if lake_counts[day] <= max(SMALL_DAY_ROWS, 2 * update_counts[day])
        }

    def _rewrite(self, days: set[str], updates: DataFrame, arrange: bool) -> None:
        """Idempotently merge updates into `days`, rewriting only the partitions that change."""
        candidates, unmatched = split_match_candidates(self.lake.read(days), updates)
        staging_dir = self.folder.new_child("_merging-")
        try:
            merged = spill_to_parquet(
                _merge_transactions(candidates, updates), staging_dir.path
            )
            if changed_days := self.lake.partitions_of(merged.filter("is_changed")):
                day_filter = self.lake.is_in(changed_days)
                unchanged = unmatched.filter(day_filter)
                upserts = merged.filter(day_filter).drop("is_changed")
                if arrange:
                    self.lake.replace_partitions(unchanged.unionByName(upserts))
                else:
                    self.lake.revise(unchanged, upserts)
        finally:
            staging_dir.remove()


def _merge_transactions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge both inputs into one row per key, flagging new or modified rows with `is_changed`.

    The fraud label comes from the latest message. Other fields come from the historical row if
    there is one, otherwise from that message. A message that is already stored keeps its original
    exchange rate.
    """
    base_columns = ("from_history", "first_label", "exchange_rate", *_DETAIL_COLUMNS)
    content = F.struct("fraud_label", *base_columns)
    base = F.struct(
        base_columns[0],
        *ARRIVAL_ORDER,
        "fraud_label",
        F.isnotnull("before"),
        *base_columns[1:],
    )
    position = F.when(F.col("is_changed"), F.struct(*ARRIVAL_ORDER)).otherwise(
        F.col("stored_at")
    )
    return (
        existing.withColumns({"before": content, "stored_at": F.struct(*ARRIVAL_ORDER)})
        .unionByName(updates, allowMissingColumns=True)
        .groupBy(key_hash(), *_DATED_KEY)
        .agg(
            F.max(F.struct(*ARRIVAL_ORDER, "fraud_label")).alias("last"),
            F.max(base).alias("base"),
            F.max("before").alias("before"),
            F.max("stored_at").alias("stored_at"),
        )
        .select(
            *_DATED_KEY,
            "last.*",
            *[f"base.{name}" for name in base_columns],
            "before",
            "stored_at",
        )
        .withColumn("is_changed", ~content.eqNullSafe(F.col("before")))
        .withColumn("position", position)
        .select(*_DATED_KEY, "position.*", "fraud_label", *base_columns, "is_changed")
    )


class CombinedTotalsJob(StreamJob):
    """Maintains daily totals over deduplicated historical and streaming transactions.

    The history is read only once, to bootstrap a ledger of transaction keys partitioned by day. The
    stream appends new keys and new fraud labels, and each batch reads only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str, history: DataFrame):
        super().__init__(spark, path)
        self.history = empty_text_as_null(
            filter_with_event_time(history).select(*_DATED_KEY, "is_fraud")
        )
        self.ledger = self.table(
            "ledger", build_schema(*_DATED_KEY, "is_fraud"), partition_by="event_day"
        )
        count_types = {"n_history": "bigint", "n_live": "bigint"}
        self.totals = self.table(
            "totals",
            build_schema(
                "event_day", "n_fraud", "total_usd", "fraud_usd", **count_types
            ),
        )

    def set_up(self) -> None:
        """Bootstrap the ledger and totals from the history, unless already initialized."""
        if not self.totals.has("history"):
            self.ledger.append(deduplicate_keys(self.history), "history")
            keys = self.ledger.read().withColumn("origin", F.lit("history"))
            self._add_to_totals(keys, "history")

    def prepare(self, source: DataFrame) -> DataFrame:
        tx = filter_with_event_time(curate(decode_valid_transactions(source)))
        return empty_text_as_null(tx.select(*_DATED_KEY, "is_fraud"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger_df = self.ledger.read(self.ledger.partitions_of(batch_df))
        existing_keys = ledger_df.withColumnRenamed("is_fraud", "was_fraud")
        batch_keys = broadcast_if_small(batch_df.select(*TRANSACTION_KEY).distinct())
        is_new = F.col("was_fraud").isNull()
        changes = materialize(
            null_safe_join(existing_keys, batch_keys, TRANSACTION_KEY, "semi")
            .unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*_DATED_KEY)
            .agg(
                F.max("was_fraud").alias("was_fraud"),
                F.max("is_fraud").alias("is_fraud"),
            )
            .filter(is_new | (F.col("is_fraud") > F.col("was_fraud")))
            .withColumn("origin", F.when(is_new, "live").otherwise("label"))
        )
        self._add_to_totals(changes, batch_id)
        self.ledger.append(changes, batch_id)

    def read(self) -> DataFrame:
        """Return the daily totals as of the last completed batch."""
        n_tx = (F.col("n_history") + F.col("n_live")).alias("n_tx")
        return self.totals.read().select(
            "event_day",
            "n_history",
            "n_live",
            n_tx,
            "n_fraud",
            "total_usd",
            "fraud_usd",
        )

    def _add_to_totals(self, changes: DataFrame, write_id: int | str) -> None:
        """Add `changes` to the daily totals.

        Rows whose `origin` is `label` were already counted and have just been relabelled as fraud,
        so they only contribute to the fraud totals.
        """
        origin = F.col("origin")
        deltas = changes.groupBy("event_day").agg(
            F.count_if(origin == "history").alias("n_history"),
            F.count_if(origin == "live").alias("n_live"),
            n_fraud(),
            total(F.when(origin != "label", F.col("amount_usd"))).alias("total_usd"),
            total(if_fraud("amount_usd")).alias("fraud_usd"),
        )
        combined = self.totals.read().unionByName(deltas)
        self.totals.replace(
            combined.groupBy("event_day").agg(*totals(*_DAILY_TOTAL_COLUMNS)), write_id
        )
