"""Named queries that run the corpus operators on `documents`, `labels` and `embeddings`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import bpe, mixing, quality, sharding, simhash, top_k
from cardlake.llm.corpus import read_corpus_table
from cardlake.llm.exact_dedup import deduplicate
from cardlake.llm.language import identify_languages
from cardlake.llm.production import MIX_CONFIG, N_SHARDS, token_digests, vocabulary
from cardlake.llm.secret_scan import BASE_RULES, BlobLedger
from cardlake.llm.toxicity import score_toxicity
from cardlake.llm.training import held_out, resolve_labels
from cardlake.session import create_workspace


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    return deduplicate(_read_documents(spark, data_dir)).drop("text_hash")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    digests = token_digests()
    encoded = bpe.round_trip(documents, vocabulary(tokenizer_dir))
    return encoded.withColumns(digests).select("doc_id", *digests)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    components = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return components.select("doc_id", fingerprint, "component_id")


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for every fiftieth vector id."""
    vectors = top_k.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k.search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality and its prediction at threshold 0.5."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    network = quality.fit(documents, _read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(quality.score(documents, network), threshold=0.5)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest language and whether the match is rejected as too distant."""
    languages = identify_languages(
        _read_documents(spark, data_dir), learn_from=~held_out()
    )
    return languages.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return mixing.plan_mix(_read_documents(spark, data_dir), MIX_CONFIG).drop(
        "spans", "text_hash"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its prediction at threshold 0.7."""
    labels = _read_training_labels(spark, data_dir, "toxic")
    return _select_predictions(
        score_toxicity(_read_documents(spark, data_dir), labels), threshold=0.7
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot in id order, balancing shards by byte size."""
    return sharding.assign_shards(_read_documents(spark, data_dir), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. With a persistent `ledger_dir`, reruns are incremental."""
    ledger = BlobLedger(spark, ledger_dir or f"{create_workspace(spark)}/ledger")
    base_kinds = [rule.kind for rule in BASE_RULES]
    return ledger.scan(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return resolve_labels(
        read_corpus_table(spark, data_dir, "labels").filter(~held_out()), column
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
