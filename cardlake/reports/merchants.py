"""Merchant rankings and fraud risk. Names are not normalized; unnamed merchants are excluded."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.measures import (
    fraud_aggregates,
    if_fraud,
    is_fraud,
    n_tx,
    total,
)
from cardlake.functions.times import is_within_interval
from cardlake.functions.values import known
from cardlake.operators.components import connected_components
from cardlake.operators.curate import filter_with_event_time
from cardlake.operators.dedup import deduplicate_transactions
from cardlake.operators.frames import top_n_rows
from cardlake.operators.joins import broadcast_if_small, null_safe_join
from cardlake.schemas import CARD_KEY
from cardlake.session import materialize

EXPOSURE_PERIOD = timedelta(days=30)

# Type prefixes for graph node IDs. Users sort first, so each component ID is a user node.
_USER_TAG = "1"
_MERCHANT_TAG = "2"


def risky_merchants(tx: DataFrame, min_tx: int = 5, n: int = 20) -> DataFrame:
    """Return the top `n` merchants by fraud rate, among those with at least `min_tx` rows."""
    merchant_stats = (
        tx.filter(known("merchant_name"))
        .groupBy("merchant_name")
        .agg(*fraud_aggregates(), total(if_fraud("amount_usd")).alias("fraud_usd"))
        .filter(F.col("n_tx") >= min_tx)
    )
    return top_n_rows(merchant_stats, n, F.desc("fraud_rate"), "merchant_name")


def top_merchants_by_state(tx: DataFrame, n: int = 5) -> DataFrame:
    """Return each state's top `n` merchants by count and by value, with both ranks.

    Avoids sorting all of a state's merchants in one partition: Spark limits each task to `n` rows
    per state before the shuffle, and ranks are then computed by counting higher-ranked merchants.
    """
    sort_keys = {
        "by_count": F.struct((-F.col("n_tx")).alias("size"), "merchant_name"),
        "by_value": F.struct((-F.col("total_usd")).alias("size"), "merchant_name"),
    }
    merchant_stats = materialize(
        tx.filter(known("merchant_name"))
        .groupBy("merchant_state", "merchant_name")
        .agg(n_tx(), total("amount_usd").alias("total_usd"))
    ).withColumns(sort_keys)

    def select_top_n(sort_column: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("merchant_state").orderBy(sort_column)
        )
        return (
            merchant_stats.withColumn("rank", rank)
            .filter(F.col("rank") <= n)
            .drop("rank")
        )

    top_merchants = broadcast_if_small(
        select_top_n("by_count").union(select_top_n("by_value")).distinct()
    )
    peer_merchants = merchant_stats.select(
        "merchant_state", F.struct("n_tx", *sort_keys).alias("rival")
    )
    return (
        null_safe_join(peer_merchants, top_merchants, ["merchant_state"], "inner")
        .groupBy("merchant_state", "merchant_name", "n_tx", "total_usd")
        .agg(
            F.count_if(F.col("rival.by_count") <= F.col("by_count")).alias(
                "count_rank"
            ),
            F.count_if(F.col("rival.by_value") <= F.col("by_value")).alias(
                "value_rank"
            ),
            (F.col("n_tx") / F.sum("rival.n_tx")).alias("tx_share"),
        )
    )


def merchants_before_fraud(
    tx: DataFrame, period: timedelta = EXPOSURE_PERIOD, min_exposed: int = 3
) -> DataFrame:
    """Find merchants that are likely points of card compromise.

    A merchant qualifies if at least `min_exposed` cards were used there within `period` before
    their first fraudulent transaction.
    """
    card_tx = filter_with_event_time(tx).filter(known(*CARD_KEY))
    first_frauds = (
        card_tx.filter(is_fraud())
        .groupBy(*CARD_KEY)
        .agg(F.min("event_ts").alias("hit_at"))
    )
    in_exposure_period = (F.col("event_ts") < F.col("hit_at")) & is_within_interval(
        "event_ts", "hit_at", period
    )
    exposure_ts = F.when(in_exposure_period, F.col("event_ts"))
    return (
        card_tx.filter(known("merchant_name"))
        .join(broadcast_if_small(first_frauds), list(CARD_KEY), "left")
        .groupBy("merchant_name", *CARD_KEY)
        .agg(
            F.min(exposure_ts).alias("first_visit"),
            F.max(exposure_ts).alias("last_visit"),
        )
        .groupBy("merchant_name")
        .agg(
            F.count("*").alias("n_cards"),
            F.count("first_visit").alias("n_exposed"),
            (F.count("first_visit") / F.count("*")).alias("exposed_share"),
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
        )
        .filter(F.col("n_exposed") >= min_exposed)
    )


def fraud_linked_groups(tx: DataFrame, min_shared: int = 2) -> DataFrame:
    """Group users and merchants linked by repeated fraud into connected components.

    An edge requires at least `min_shared` distinct fraudulent transactions with a known merchant
    state. Online merchants have no state, which keeps them from connecting unrelated users.
    """
    fraud_tx = tx.filter(is_fraud() & known("user_id", "merchant_name"))
    edges = materialize(
        deduplicate_transactions(fraud_tx, "user_id", "merchant_name", "merchant_state")
        .filter(known("merchant_state"))
        .groupBy(
            F.concat(F.lit(_USER_TAG), "user_id").alias("user"),
            F.concat(F.lit(_MERCHANT_TAG), "merchant_name").alias("merchant"),
        )
        .count()
        .filter(F.col("count") >= min_shared)
    )
    node_components = connected_components(edges, "user", "merchant")
    is_user = F.col("node").startswith(_USER_TAG)
    component_sizes = node_components.groupBy("component").agg(
        F.count_if(is_user).alias("n_users"), F.count_if(~is_user).alias("n_merchants")
    )
    degrees = (
        edges.select(F.explode(F.array("user", "merchant")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("n_links"))
    )
    return null_safe_join(
        node_components.join(degrees, "node"), component_sizes, ["component"], "inner"
    ).select(
        F.when(is_user, "user").otherwise("merchant").alias("member_type"),
        F.substr("node", F.lit(2)).alias("member_name"),
        F.substr("component", F.lit(2)).alias("group_id"),
        "n_users",
        "n_merchants",
        "n_links",
    )
