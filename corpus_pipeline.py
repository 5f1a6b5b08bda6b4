"""Build a tokenised training mix from raw documents.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one. Results are materialised as Parquet on
shared storage, so losing an executor recomputes only part of one stage. Stages accept null
values, duplicate rows and empty tables, and pass through columns that they do not use.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import bpe
from cardlake.llm.corpus import (
    apply_decisions,
    read_corpus_table,
    materialize_to_parquet,
)
from cardlake.llm.exact_dedup import deduplicate
from cardlake.llm.language import identify_languages
from cardlake.llm.mixing import mix_documents
from cardlake.llm.production import MIX_CONFIG, token_digests, vocabulary
from cardlake.llm.simhash import find_near_duplicates
from cardlake.llm.training import held_out
from cardlake.session import build_session, configure


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus."""
    configure(spark)
    predictions = identify_languages(docs, learn_from=~held_out())
    return apply_decisions(docs, predictions, F.count_if(~F.col("rejected")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    configure(spark)
    return apply_decisions(docs, deduplicate(docs), F.bool_or("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates."""
    configure(spark)
    duplicate_groups = find_near_duplicates(docs, shingle_words=3, max_distance=3)
    return apply_decisions(docs, duplicate_groups, F.bool_or("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to meet each source's target, dropping those with no words."""
    configure(spark)
    return mix_documents(docs, MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, adding digests of the ids and of the decoded text."""
    encoded = bpe.round_trip(docs, vocabulary())
    return encoded.withColumns(token_digests()).drop("text", "packed_ids", "decoded")


STAGES = [
    ("language_id", drop_unknown_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in a data directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
