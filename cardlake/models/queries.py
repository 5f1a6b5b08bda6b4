"""Segmentation and scoring jobs that run on the export in a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.models import accounts
from cardlake.models.features import FEATURES
from cardlake.models.fraud_score import Scorecard, evaluate_scores
from cardlake.operators.frames import format_output
from cardlake.schemas import RAW_FIELDS
from cardlake.session import materialize, create_workspace
from cardlake.sources.folders import Folder
from cardlake.sources.tables import read_export_transactions

log = logging.getLogger(__name__)


def segment_within_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each account's transactions into up to four pseudo-users."""
    return accounts.segment_accounts(read_export_transactions(spark, data_dir)).drop(
        "converged"
    )


def fraud_score_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Train a fraud model on transactions before `cutoff_date` and score those on or after it.

    The model is saved together with its evaluation metrics for the test period.
    """
    tx = read_export_transactions(spark, data_dir)
    in_test_period = F.col("event_day") >= F.lit(cutoff_date)
    path = create_workspace(spark)
    Scorecard.fit(tx.filter(~in_test_period)).save(spark, path)

    scored = Scorecard.load(spark, path).score(tx.filter(in_test_period))
    scored = materialize(scored.select("row_id", "is_fraud", "score"))
    metrics = evaluate_scores(scored).first().asDict()
    Folder(spark, path).write_note("quality.json", metrics)
    log.info("Fraud score from %s on: %s", cutoff_date, metrics)
    return scored
