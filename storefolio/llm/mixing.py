"""Temperature-based source mixing, using only built-in functions.

A source with share ``p`` of all tokens gets a weight proportional to ``p ** exponent``: 1 keeps the corpus
distribution, and 0 weights all sources uniformly. The exponent is found by bisection, and each source's token budget
is its weight times the total budget. Its documents are hashed into blocks, the blocks are permuted for each epoch, and
the source is sampled in that order until its budget is exhausted.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefolio.llm.corpus import with_prefix_sum, words
from storefolio.operators.joins import skew_safe_lookup
from storefolio.session import checkpoint

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
HALVINGS_PER_PASS = 7
BISECTION_PASSES = 3

# Prefix sums over a source's blocks are partitioned by this many leading bits of the sort key.
STRIPE_BITS = 8


@dataclass(frozen=True)
class MixConfig:
    """Targets and constraints for source mixing.

    ``target_entropy`` is the entropy of the weights, normalized by that of uniform weights; None closes three quarters
    of the entropy gap between the corpus and uniform weights. ``max_epochs`` caps the passes over each source, and
    takes precedence if the two conflict. ``total_tokens`` is the budget across all sources; None uses the corpus size.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    total_tokens: int | None = None
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if not 0 <= (self.target_entropy or 0) <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if (
            self.max_epochs <= 0
            or self.block_tokens < 1
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "max_epochs and block_tokens must be positive, and total_tokens must not be negative"
            )


def compute_source_weights(
    source_sizes: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget``, given one row per source with a positive ``source_tokens``.

    Uses the smallest exponent in [0, 1] that exceeds neither the target entropy nor the epoch limit, falling back to 1.
    Raises ``ValueError`` if no exponent can meet the budget within ``max_epochs``.
    """
    source_sizes = checkpoint(source_sizes)
    n_sources, corpus_tokens = source_sizes.select(
        F.count("*"), F.sum("source_tokens")
    ).first()
    total_tokens = (
        (corpus_tokens or 0) if config.total_tokens is None else config.total_tokens
    )
    if n_sources and total_tokens > config.max_epochs * corpus_tokens:
        raise ValueError(
            f"{config.max_epochs} epochs of {corpus_tokens} tokens cannot fill a budget of {total_tokens}"
        )
    share = F.col("source_tokens") / (corpus_tokens or 1)
    exponent = (
        _bisect_exponent(
            source_sizes, share, n_sources, total_tokens / corpus_tokens, config
        )
        if n_sources > 1
        else 1.0
    )
    weight = F.pow(share, exponent) / (
        source_sizes.select(F.sum(F.pow(share, exponent))).first()[0] or 1.0
    )
    budget = F.least(
        F.round(weight * total_tokens), F.col("source_tokens") * config.max_epochs
    ).cast("bigint")
    return source_sizes.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def build_mixing_schedule(
    docs: DataFrame, config: MixConfig = MixConfig(), n_tokens: Column | None = None
) -> DataFrame:
    """Return one row for each time a document is sampled, without shuffling any text.

    The columns are ``doc_id``, ``row_hash``, ``source``, ``n_tokens``, ``epoch`` (zero-based), ``block``,
    ``source_offset`` (tokens already sampled from the source), ``progress``, and the source's ``exponent``,
    ``weight`` and ``budget``. Each source fills its budget, overshooting by less than one document. Sorting by
    ``progress``, ``source`` and ``source_offset`` interleaves the blocks so that the weights hold throughout the mix.

    Token counts default to word counts unless ``n_tokens`` is given. Documents without tokens are never sampled. Null
    sources and ids are treated as ordinary values. Rows with the same id, source and text are sampled together, as one
    row with their token counts summed. The result does not depend on the order or partitioning of the input.
    """
    token_counts = docs.select(
        "doc_id",
        _row_hash(),
        "source",
        (F.size(words("text")) if n_tokens is None else n_tokens).alias("n_tokens"),
    )
    distinct_docs = checkpoint(
        token_counts.groupBy("doc_id", "row_hash", "source")
        .agg(F.sum("n_tokens").cast("bigint").alias("n_tokens"))
        .where("n_tokens > 0")
        .withColumn("source_key", F.to_json(F.array("source")))
    )
    source_weights = compute_source_weights(
        distinct_docs.groupBy("source_key").agg(
            F.sum("n_tokens").alias("source_tokens")
        ),
        config,
    )
    seed = F.lit(config.seed)
    n_blocks = F.ceil(F.col("source_tokens") / config.block_tokens)
    block_assignments = skew_safe_lookup(
        distinct_docs, source_weights, "source_key", "inner"
    )
    block_assignments = checkpoint(
        block_assignments.withColumn(
            "block", F.pmod(F.xxhash64("row_hash", seed), n_blocks)
        )
    )

    sort_key = F.xxhash64("row_hash", "epoch", seed)
    block_window = Window.partitionBy("source_key", "block", "epoch").orderBy(
        sort_key, "doc_id"
    )
    offset = (
        F.col("block_offset") + F.sum("n_tokens").over(block_window) - F.col("n_tokens")
    )
    return (
        block_assignments.join(
            _permute_blocks(block_assignments, seed), ["source_key", "block"]
        )
        .withColumns(
            {
                "source_offset": offset,
                "progress": F.try_divide("block_offset", "budget"),
            }
        )
        .where("source_offset < budget")
        .select(
            *token_counts.columns,
            "epoch",
            "block",
            "source_offset",
            "progress",
            "exponent",
            "weight",
            "budget",
        )
    )


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), n_tokens: Column | None = None
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``build_mixing_schedule`` samples it, in any order."""
    schedule = build_mixing_schedule(docs, config, n_tokens).select(
        F.col("doc_id").alias("id"), F.col("row_hash").alias("hash")
    )
    keyed = docs.select("doc_id", _row_hash(), F.struct("*").alias("row"))
    join_condition = (F.col("row_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(
        F.col("id")
    )
    # Use a shuffle hash join to avoid sorting the document text.
    return keyed.join(schedule.hint("shuffle_hash"), join_condition).select("row.*")


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "source", F.isnull("source"), "text").alias("row_hash")


def _bisect_exponent(
    source_sizes: DataFrame,
    share: Column,
    n_sources: int,
    mean_epochs: float,
    config: MixConfig,
) -> float:
    """Find the smallest exponent that satisfies the entropy and epoch limits, falling back to 1.

    Entropy and the maximum epochs of any source both decrease as the exponent increases, so one bisection covers both.
    """

    def evaluate_exponents(exponents: list[float]) -> DataFrame:
        candidates = source_sizes.select(
            share.alias("share"), F.explode(F.lit(exponents)).alias("exponent")
        )
        raw_weight = F.pow("share", "exponent")
        entropy = (
            F.log(F.sum(raw_weight))
            - F.sum(raw_weight * F.log(raw_weight)) / F.sum(raw_weight)
        ) / math.log(n_sources)
        epochs = mean_epochs * F.max(raw_weight / F.col("share")) / F.sum(raw_weight)
        return candidates.groupBy("exponent").agg(
            F.least(entropy, F.lit(1.0)).alias("entropy"), epochs.alias("epochs")
        )

    target_entropy = (
        (3 + evaluate_exponents([1.0]).first().entropy) / 4
        if config.target_entropy is None
        else config.target_entropy
    )
    is_feasible = (F.col("entropy") <= target_entropy) & (
        F.col("epochs") <= config.max_epochs
    )
    low, high = 0.0, 1.0
    for _ in range(BISECTION_PASSES):
        step = (high - low) / 2**HALVINGS_PER_PASS
        midpoints = [low + i * step for i in range(2**HALVINGS_PER_PASS)]
        high = (
            evaluate_exponents(midpoints)
            .where(is_feasible)
            .select(F.coalesce(F.min("exponent"), F.lit(high)))
            .first()[0]
        )
        if high == low:
            break
        low = high - step
    return high


def _permute_blocks(block_assignments: DataFrame, seed: Column) -> DataFrame:
    """Permute each source's blocks per epoch, returning those that start within its budget with their token offsets."""
    block_sizes = block_assignments.groupBy(
        "source_key", "block", "source_tokens", "budget"
    ).agg(F.sum("n_tokens").alias("tokens"))
    epoch_blocks = (
        block_sizes.withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.expr("int(budget div source_tokens)"))),
        )
        .withColumn("order", F.xxhash64("source_key", "block", "epoch", seed))
        .withColumn("stripe", F.shiftright("order", 64 - STRIPE_BITS))
    )
    block_offsets = with_prefix_sum(
        epoch_blocks, "tokens", ["source_key", "epoch"], "stripe", ["order", "block"]
    )
    block_offsets = block_offsets.withColumn(
        "block_offset", F.col("epoch") * F.col("source_tokens") + F.col("total_before")
    )
    return block_offsets.where("block_offset < budget").select(
        "source_key", "block", "epoch", "block_offset"
    )
