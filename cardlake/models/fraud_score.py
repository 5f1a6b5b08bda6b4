"""Interpretable fraud scoring using logistic regression over categorical features.

Each feature is encoded as a token such as `hours:1` or `refund:true`. Features use only a row's own
fields, never its label or position, so the same model scores batches and streams.
"""

from dataclasses import asdict, dataclass
from itertools import chain

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.measures import n_fraud, n_tx, totals
from cardlake.functions.transactions import error_flag, error_types, hour_of_day
from cardlake.functions.values import known
from cardlake.operators.ordered import running_sum, with_running_aggregates
from cardlake.session import materialize
from cardlake.sources.folders import Folder

# Number of feature-hashing buckets per free-text field, so that every value maps to a weight
# regardless of cardinality. `text_slot` returns a value's bucket.
TEXT_HASH_BUCKETS = 1024

# L2 regularisation strength, expressed as an equivalent number of transactions.
PRIOR_STRENGTH = 2.0

_MODEL_FILE = "scorecard.json"
_ERROR = "error"
_TERMINAL_FIELDS = {"use_chip", "errors"}


@dataclass(frozen=True)
class Scorecard:
    """A linear model of the log-odds of fraud: an intercept plus a weight per feature value."""

    base: float
    weights: dict[str, dict[str, float]]
    uses_terminal: bool

    @classmethod
    def fit(cls, tx: DataFrame) -> "Scorecard":
        """Train on labelled transactions, using the terminal fields if present.

        Rows are pre-aggregated by features and label, so the table is scanned only once.
        """
        uses_terminal = _TERMINAL_FIELDS <= set(tx.columns)
        training_df = materialize(
            tx.groupBy(_traits(uses_terminal).alias("traits"), "is_fraud")
            .agg(n_tx(), n_fraud())
            .sortWithinPartitions("traits", "is_fraud")
        )
        n_rows, n_frauds = training_df.agg(*totals("n_tx", "n_fraud")).first()
        if n_frauds in (0, n_rows):
            return cls(0.0, {}, uses_terminal)

        vectorizer = CountVectorizer(inputCol="traits", outputCol="features").fit(
            training_df
        )
        model = LogisticRegression(
            labelCol="is_fraud",
            weightCol="n_tx",
            regParam=PRIOR_STRENGTH / n_rows,
            standardization=False,
            tol=1e-4,
        ).fit(vectorizer.transform(training_df))
        weights = {}
        for token, weight in sorted(
            zip(vectorizer.vocabulary, model.coefficients.toArray())
        ):
            name, value = token.split(":", 1)
            weights.setdefault(name, {})[value] = float(weight)
        return cls(model.intercept, weights, uses_terminal)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load a model written by `save`."""
        return cls(**Folder(spark, path).read_note(_MODEL_FILE))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, which must not already contain one."""
        Folder(spark, path).write_note(_MODEL_FILE, asdict(self))

    def score(self, tx: DataFrame) -> DataFrame:
        """Add `score`, the probability of fraud. It is never null, even if input fields are."""
        log_odds = F.lit(self.base)
        for name, value in _feature_columns(self.uses_terminal).items():
            log_odds += self._weight(name, value)
        if self.uses_terminal:
            log_odds = F.aggregate(
                _hashed_error_types(),
                log_odds,
                lambda acc, error: acc + self._weight(_ERROR, error),
            )
        return tx.withColumn("score", 1 / (1 + F.exp(-log_odds)))

    def _weight(self, name: str, value: Column) -> Column:
        entries = chain.from_iterable(self.weights.get(name, {}).items())
        weight_map = F.create_map(*map(F.lit, entries)).cast("map<string,double>")
        return F.coalesce(weight_map[value], F.lit(0.0))


def text_slot(text: Column) -> Column:
    """Return the hash bucket used as the feature value for a lower-cased `use_chip` or error."""
    return F.pmod(F.xxhash64(text), F.lit(TEXT_HASH_BUCKETS)).cast("string")


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row with the transaction count, fraud count and `roc_auc`.

    Tied scores count as half. The AUC is null unless both classes are present.
    """
    n_legit = F.col("n_tx") - F.col("n_fraud")
    score_counts = scored.groupBy("score").agg(n_tx(), n_fraud())
    ranked = with_running_aggregates(
        score_counts, [], ["score"], honest_so_far=running_sum(n_legit)
    )
    u_statistic = F.sum(F.col("n_fraud") * (F.col("honest_so_far") - n_legit / 2))
    n_pairs = F.sum("n_fraud").cast("double") * F.sum(n_legit)
    return ranked.agg(
        *totals("n_tx", "n_fraud"), F.try_divide(u_statistic, n_pairs).alias("roc_auc")
    )


def _traits(uses_terminal: bool) -> Column:
    """Return a row's features as an array of `name:value` tokens."""
    features = _feature_columns(uses_terminal)
    tokens = F.array(
        *[F.concat(F.lit(f"{name}:"), value) for name, value in features.items()]
    )
    if not uses_terminal:
        return tokens
    errors = F.transform(
        _hashed_error_types(), lambda error: F.concat(F.lit(f"{_ERROR}:"), error)
    )
    return F.concat(tokens, errors)


def _feature_columns(uses_terminal: bool) -> dict[str, Column]:
    """Build the feature columns. Coarse hour and amount bins smooth the sparse fine bins."""
    hour = hour_of_day()
    amount_bin = F.floor(F.log2(F.abs("amount_usd") + 1))
    features = {
        "hour": hour,
        "hours": F.floor(hour / 4),
        "size": amount_bin,
        "sizes": F.floor(amount_bin / 2),
        "refund": F.col("amount_usd") < 0,
        "online": ~known("merchant_state"),
    }
    if uses_terminal:
        features |= {
            "reading": text_slot(F.lower("use_chip")),
            "any error": error_flag(),
        }
    return {
        name: F.coalesce(value.cast("string"), F.lit(""))
        for name, value in features.items()
    }


def _hashed_error_types() -> Column:
    return F.array_distinct(
        F.transform(F.coalesce(error_types(), F.array()), text_slot)
    )
