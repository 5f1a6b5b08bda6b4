"""Materialized summary tables for the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.measures import if_fraud, n_fraud, n_tx, total, totals
from cardlake.operators.curate import filter_with_event_time
from cardlake.session import materialize
from cardlake.sources.catalog import sql_name
from cardlake.sources.stored import StoredTable

# Maps each summary name to its grouping columns.
SUMMARY_GROUPING_SETS = {
    "total": (),
    "hour": ("hour",),
    "day": ("event_day",),
    "place": ("merchant_state", "merchant_city"),
    "merchant": ("merchant_name",),
    "user": ("user_id",),
}

_DAILY_SUMMARY_SCHEMA = (
    "event_day date, merchant_state string, n_tx bigint, n_fraud bigint, "
    "total_vnd decimal(38,6), n_loads bigint, last_written_at timestamp, month date"
)


def compute_summaries(tx: DataFrame) -> DataFrame:
    """Compute all `SUMMARY_GROUPING_SETS` in a single scan, so the summaries are consistent."""
    group_columns = [
        column for columns in SUMMARY_GROUPING_SETS.values() for column in columns
    ]
    report_names = [
        F.when(F.grouping(columns[0]) == 0, name)
        for name, columns in SUMMARY_GROUPING_SETS.items()
        if columns
    ]
    measures = {
        "total_usd": total("amount_usd"),
        "total_vnd": total("amount_vnd"),
        "fraud_vnd": total(if_fraud("amount_vnd")),
    }
    group_text = F.coalesce(
        F.lpad("hour", 2, "0"),
        F.col("event_day").cast("string"),
        "merchant_state",
        "merchant_name",
        "user_id",
    )
    return (
        tx.withColumn("hour", F.hour("event_ts"))
        .groupingSets(
            [list(columns) for columns in SUMMARY_GROUPING_SETS.values()],
            *group_columns,
        )
        .agg(
            F.coalesce(*report_names, F.lit("total")).alias("report_name"),
            n_tx(),
            n_fraud(),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .withColumns({"group_text": group_text, "city_text": F.col("merchant_city")})
        .select("report_name", "group_text", "city_text", "n_tx", "n_fraud", *measures)
    )


def refresh_dashboard(
    tx: DataFrame, path: str, view_prefix: str | None = None
) -> DataFrame:
    """Overwrite the summaries at `path` in a single commit and return the stored result.

    Each summary is a separate Parquet partition. With `view_prefix`, each also gets a catalog view.
    """
    table = StoredTable(tx.sparkSession, path, partition_by="report_name")
    table.replace(compute_summaries(tx))
    if view_prefix:
        for name in SUMMARY_GROUPING_SETS:
            _create_view(table, name, sql_name(f"{view_prefix}_{name}"))
    return table.read()


class DailySummary:
    """Totals per day and state, updated incrementally by merging one load at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, _DAILY_SUMMARY_SCHEMA, partition_by="month"
        )

    def add_load(self, load_id: str, tx: DataFrame) -> None:
        """Merge a load into the totals, counting late rows under their event day.

        Idempotent: a `load_id` that has already been committed is skipped.
        """
        if self._table.has(load_id):
            return
        group_columns = ("month", "event_day", "merchant_state")
        load_totals = materialize(
            filter_with_event_time(tx)
            .withColumn("month", F.trunc("event_day", "month"))
            .groupBy(*group_columns)
            .agg(
                n_tx(),
                n_fraud(),
                total("amount_vnd").alias("total_vnd"),
                F.lit(1).alias("n_loads"),
                F.max("written_at").alias("last_written_at"),
            )
        )
        merged = (
            self._table.read(self._table.partitions_of(load_totals))
            .unionByName(load_totals)
            .groupBy(*group_columns)
            .agg(
                *totals("n_tx", "n_fraud", "total_vnd", "n_loads"),
                F.max("last_written_at").alias("last_written_at"),
            )
        )
        self._table.replace_partitions(merged, write_id=load_id)

    def read(self) -> DataFrame:
        """Return the summary of all committed loads."""
        return self._table.read().drop("month")


def _create_view(table: StoredTable, report_name: str, view_name: str) -> None:
    if table.read([report_name]).inputFiles():
        query = f"SELECT * FROM parquet.`{table.folder.path}/report_name={report_name}`"
    else:
        columns = table.read().drop("report_name").dtypes
        null_columns = ", ".join(
            f"cast(NULL AS {dtype}) AS {name}" for name, dtype in columns
        )
        query = f"SELECT {null_columns} WHERE false"
    table.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
