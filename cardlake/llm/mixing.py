"""Weighted source mixing by Sainte-Laguë apportionment, using only DataFrame operations.

The mix consists of blocks with a fixed word count, distributed evenly across shards. Each block is
allocated to the source with the highest quotient, target / (2 * allocated blocks + 1). This gives
every shard integer quotas close to the target shares without accumulating rounding errors.

Each source's documents are concatenated in a seeded random order and split into blocks. Quotas are
filled with consecutive blocks from a seeded offset, wrapping around for additional epochs. No word
is repeated until all have been sampled, and at most two documents per source are sampled in part.

Running sums are computed in slices, so neither a large source nor a large number of sources is
bottlenecked on a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.corpus import (
    apply_decisions,
    materialize_to_parquet,
    text_hash,
    text_or_empty,
)
from cardlake.operators.joins import broadcast_if_small, null_safe_join
from cardlake.operators.ordered import group_sum, running_sum, with_running_aggregates
from cardlake.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_BLOCKS_PER_TARGET = 100


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weights` is either a mapping by source name (missing sources get 0) or a sequence cycled over
    the sources in code point order, nulls last. The total word budget is `volume` times the corpus
    word count, and each source is capped at `max_epochs` times its own word count. The block size
    is `max_block_words`, reduced if the smallest target would span fewer than 100 blocks.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    n_shards: int = 16
    max_block_words: int = 1024
    seed: int = 42


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's sampled word `spans` and their total word count as `taken`.

    Each span has a `shard`, a zero-based `first_word` and `n_words`. Rows also include `source`,
    `size` in words, `source_size` and the source's `target`. Null is treated as its own source. A
    null or empty text has size 0 and no spans. Duplicate rows count as separate documents. The
    result depends only on the input rows and `config`, and empty input returns no rows.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialize_to_parquet(
        documents.select(
            "doc_id", text_hash(), F.col("source").cast("string"), word_count
        )
    )
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets, word_budget = _compute_source_targets(
        _with_source_weights(source_sizes, config.weights), config
    )

    random_order = [
        F.xxhash64(F.lit(config.seed), "doc_id", "text_hash"),
        "doc_id",
        "text_hash",
    ]
    doc_offsets = with_running_aggregates(
        doc_sizes, ["source"], random_order, end=running_sum("size")
    )
    selections = broadcast_if_small(_select_blocks(targets, word_budget, config))
    n_sampled_words = F.aggregate(
        "spans.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        null_safe_join(doc_offsets, selections, ["source"], "inner")
        .withColumn("spans", _spans(config))
        .withColumn("taken", n_sampled_words)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "spans",
            "text_hash",
        )
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as whole documents with all columns, repeated as often as they are sampled.

    Partially sampled documents (at most two per source) are rounded to the nearest whole number
    of copies. Documents with no words are dropped.
    """
    copy_count = F.round(F.try_divide(F.sum("taken"), F.max("size")))
    return apply_decisions(
        documents, plan_mix(documents, config), F.zeroifnull(copy_count), ["source"]
    )


def allocate_block_quotas(
    targets: DataFrame, n_blocks: int, n_shards: int
) -> DataFrame:
    """Return each source's block `quota` per `shard` and its total in earlier shards, `n_before`.

    Blocks are allocated by descending quotient, with ties broken by source order, and fill shards
    sequentially. A source's share determines its cumulative allocation to within a few blocks, so
    only quotients near each shard boundary are ranked: about two per source for any block count.
    """
    active_sources = targets.filter(F.col("target") > 0).select("source", "target")
    n_sources, total_target = active_sources.agg(F.count("*"), F.sum("target")).first()
    cumulative_blocks = F.expr(f"{n_blocks}L * (shard + 1) div {n_shards}")

    def round_share(margin: float) -> Column:
        share = (
            F.col("target")
            / F.lit(total_target).cast("double")
            * (cumulative_blocks + margin)
        )
        return F.greatest(F.floor(share + 0.5), F.lit(0))

    # Rounding error is at most half a block per source, so the total is below this margin.
    margin = n_sources / 2 + 1
    candidates = (
        active_sources.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        )
        .withColumn("certain", round_share(-margin))
        .withColumn("held", F.explode(F.sequence("certain", round_share(margin))))
    )
    quotient = F.col("target") / (2 * F.col("held") + 1)
    ranked = with_running_aggregates(
        candidates,
        ["shard"],
        [-quotient, *_source_order()],
        place=running_sum(F.lit(1)),
        all_certain=group_sum(
            F.when(F.col("held") == F.col("certain"), F.col("certain"))
        ),
    )
    is_allocated = F.col("all_certain") + F.col("place") <= cumulative_blocks
    cumulative_quotas = ranked.groupBy("source", "shard").agg(
        (F.max("certain") + F.count_if(is_allocated)).alias("so_far")
    )
    n_before = F.lag("so_far", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return cumulative_quotas.select(
        "source",
        "shard",
        (F.col("so_far") - n_before).alias("quota"),
        n_before.alias("n_before"),
    )


def _source_order() -> list[Column]:
    return [F.col("source").isNull(), F.col("source")]


def _with_source_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        return source_sizes.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    ranked = with_running_aggregates(
        source_sizes, [], _source_order(), place=running_sum(F.lit(1))
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(value) for value in weights]), weight_index)
    return materialize(ranked.withColumn("weight", weight).drop("place"))


def _compute_source_targets(
    sources: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Compute each source's target word count by water-filling, and the total word budget.

    Sources reach their caps in order of cap / weight. Each capped source leaves more words per
    unit weight for the rest, so redistributing the excess converges to the maximum such level.
    """
    weight = F.col("weight")
    word_cap = F.when(
        weight > 0, F.col("source_size") * float(config.max_epochs)
    ).otherwise(0.0)
    totals = sources.agg(F.sum("source_size"), F.sum(word_cap), F.sum(weight)).first()
    total_words, total_cap, total_weight = (total or 0 for total in totals)
    word_budget = min(config.volume * total_words, total_cap)

    running_totals = with_running_aggregates(
        sources.filter(weight > 0),
        [],
        [word_cap / weight, *_source_order()],
        limits=running_sum(word_cap),
        weights=running_sum(weight),
    )
    remaining_words = word_budget - (F.col("limits") - word_cap)
    remaining_weight = total_weight - (F.col("weights") - weight)
    words_per_weight = (
        running_totals.agg(
            F.max(F.try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    return (
        sources.withColumn("target", F.least(word_cap, words_per_weight * weight)),
        word_budget,
    )


def _select_blocks(
    targets: DataFrame, word_budget: float, config: MixConfig
) -> DataFrame:
    """Add each source's start offset (`origin`) and relative word range per shard (`stretches`)."""
    min_target = (
        targets.filter(F.col("target") > 0).agg(F.min("target")).first()[0] or 0
    )
    block_size = max(
        1, min(config.max_block_words, int(min_target / _MIN_BLOCKS_PER_TARGET))
    )
    quotas = allocate_block_quotas(
        targets, round(word_budget / block_size), config.n_shards
    )

    shard_range = F.struct(
        "shard",
        (F.col("n_before") * block_size).alias("start"),
        ((F.col("n_before") + F.col("quota")) * block_size).alias("stop"),
    )
    ranges_by_source = (
        quotas.filter(F.col("quota") > 0)
        .groupBy("source")
        .agg(F.sort_array(F.collect_list(shard_range)).alias("stretches"))
    )
    n_source_blocks = F.greatest(F.ceil(F.col("source_size") / block_size), F.lit(1))
    first_block = F.pmod(F.xxhash64(F.lit(config.seed), "source"), n_source_blocks)
    return null_safe_join(targets, ranges_by_source, ["source"], "left").withColumns(
        {
            "origin": first_block * block_size,
            "stretches": F.coalesce("stretches", F.array()),
        }
    )


def _spans(config: MixConfig) -> Column:
    """Return the spans where a document overlaps its source's shard ranges, across all epochs."""
    word_cap = F.floor(F.col("source_size") * float(config.max_epochs))

    def get_epoch_spans(epoch: int) -> Column:
        doc_end = F.col("end") - F.col("origin") + epoch * F.col("source_size")
        doc_start = doc_end - F.col("size")

        def compute_overlap(shard_range: Column) -> Column:
            start = F.greatest(shard_range["start"], doc_start)
            return F.struct(
                shard_range["shard"].alias("shard"),
                (start - doc_start).alias("first_word"),
                (F.least(shard_range["stop"], doc_end, word_cap) - start).alias(
                    "n_words"
                ),
            )

        return F.filter(
            F.transform("stretches", compute_overlap), lambda span: span["n_words"] > 0
        )

    return F.concat(*map(get_epoch_spans, range(math.ceil(config.max_epochs) + 1)))
