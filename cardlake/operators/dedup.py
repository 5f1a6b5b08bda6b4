"""Transaction deduplication.

Duplicates are removed by aggregation, so each task shuffles one row per key regardless of how
many duplicates a transaction has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.operators.joins import broadcast_if_small
from cardlake.schemas import TRANSACTION_KEY

# Among duplicates with the same `is_fraud`, keep the row that sorts first by these columns.
TIE_BREAKERS = (
    "year_text",
    "month_text",
    "day_text",
    "merchant_city",
    "merchant_state",
    "zip",
    "fraud_label",
    "exchange_rate",
    "use_chip",
    "mcc",
    "errors",
)

# These are derived from the key, so also grouping by them does not change the groups.
_KEY_DERIVED_COLUMNS = ("event_ts", "event_day", "_plain_date")

_PLAIN_DATE_SQL = (
    r"if(date_text RLIKE r'\A[0-9]{1,4}/[0-9]{1,4}/[0-9]{1,4}\z', date_text, NULL)"
)

# Bloom filter: each hash sets three bits in one of 2**20 words, so it stays small for any input.
_BLOOM_WORD_SQL = "shiftrightunsigned(_hash, 44)"
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def deduplicate_keys(tx: DataFrame) -> DataFrame:
    """Return each transaction's key and event time, with `is_fraud` set if any duplicate is fraud.

    Cheaper than `deduplicate_transactions` when no other columns are needed.
    """
    return tx.groupBy(*key_columns(tx)).agg(F.max("is_fraud").alias("is_fraud"))


def deduplicate_transactions(tx: DataFrame, *columns: str) -> DataFrame:
    """Keep one full row per transaction key, chosen independently of input order.

    Pass `columns` to select the output and prune unused columns before the shuffle.
    """
    columns = columns or tx.columns
    required_cols = {*TRANSACTION_KEY, "is_fraud", *TIE_BREAKERS, *columns}
    if unused_cols := [name for name in tx.columns if name not in required_cols]:
        tx = tx.drop(*unused_cols)
    deduped = tx.groupBy(key_hash(), *key_columns(tx)).agg(
        F.min(ranked_copy(tx)).alias("copy")
    )
    return deduped.selectExpr("*", "copy.*").selectExpr(
        *[f"`{name}`" for name in columns]
    )


def deduplicate_by_date(tx: DataFrame, *columns: str) -> DataFrame:
    """Apply `deduplicate_transactions` to a small input and partition it by date in one shuffle.

    Non-numeric dates all go to the same partition, since they may share an output directory.
    """
    partitioned = tx.selectExpr("*", f"{_PLAIN_DATE_SQL} AS _plain_date").repartition(
        "_plain_date"
    )
    selected_cols = (*(columns or tx.columns), "_plain_date")
    return deduplicate_transactions(partitioned, *selected_cols).drop("_plain_date")


def split_duplicate_candidates(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `tx` into possible duplicates and unique rows. Only key hashes are shuffled."""
    counts = tx.groupBy(key_hash().alias("_hash")).count()
    return _split_by_hashes(tx, counts.filter(F.col("count") > 1))


def split_match_candidates(
    tx: DataFrame, other_tx: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `tx` into rows whose key may occur in `other_tx` and rows whose key does not."""
    return _split_by_hashes(tx, other_tx.select(key_hash().alias("_hash")))


def _split_by_hashes(tx: DataFrame, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `tx` into Bloom filter hits and misses.

    Hits may include false positives, so they still need an exact key comparison.
    """
    bitmap = hashes.groupBy(F.expr(f"{_BLOOM_WORD_SQL} AS _word")).agg(
        F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits")
    )
    hashed = tx.withColumn("_hash", key_hash()).withColumn(
        "_word", F.expr(_BLOOM_WORD_SQL)
    )
    joined = hashed.join(broadcast_if_small(bitmap), "_word", "left")
    is_hit = F.expr(f"(~coalesce(_bits, 0L) & ({_BLOOM_MASK_SQL})) = 0")
    hits = joined.filter(is_hit)
    misses = joined.filter(~is_hit)
    temp_cols = ("_hash", "_word", "_bits")
    return hits.drop(*temp_cols), misses.drop(*temp_cols)


def key_hash() -> Column:
    """Hash the transaction key. Grouping by it first saves string comparisons when Spark sorts."""
    return F.expr(f"xxhash64({', '.join(TRANSACTION_KEY)})")


def key_columns(tx: DataFrame) -> list[str]:
    """Return the transaction key columns, plus any key-derived columns present in `tx`."""
    return [
        *TRANSACTION_KEY,
        *(name for name in _KEY_DERIVED_COLUMNS if name in tx.columns),
    ]


def ranked_copy(tx: DataFrame) -> Column:
    """Pack the non-key columns into a struct whose minimum is the duplicate to keep.

    Fraud sorts first so a late-arriving label is never lost, then `TIE_BREAKERS` with nulls last.
    """
    tie_breakers = [name for name in TIE_BREAKERS if name in tx.columns]
    handled_cols = {*key_columns(tx), *tie_breakers}
    fields = ["-is_fraud AS _fraud_first"]
    fields += [f"{name} IS NULL AS _no_{name}, {name}" for name in tie_breakers]
    fields += [f"`{name}`" for name in tx.columns if name not in handled_cols]
    return F.expr(f"struct({', '.join(fields)})")
