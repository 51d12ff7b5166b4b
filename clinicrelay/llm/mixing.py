"""Temperature-based source mixing, using only DataFrame functions.

Each source's weight is its token share raised to an exponent, then normalised: 1 keeps the natural
distribution and 0 weights all sources equally. To apply the weights, each source is hashed into
blocks, which are reshuffled every epoch and read until the source's token quota is reached.
Only a few aggregates are collected to the driver, so there is no limit on the number of sources.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicrelay.algorithms.lookups import with_join_hint
from clinicrelay.algorithms.ordering import sum_before, with_running_aggregates
from clinicrelay.functions.columns import unique_column_name
from clinicrelay.llm.frames import sanitize_text
from clinicrelay.storage import scratch_tables, materialize_parquet

# Each aggregation evaluates every midpoint reachable in six bisection steps; four passes give 24.
_HALVINGS_PER_PASS, _PASSES = 6, 4


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The exponent is lowered from 1 until the entropy of the weights reaches ``target_entropy`` (a
    fraction of the entropy of uniform weights), or until any source would be read more than
    ``max_epochs`` times, whichever comes first. ``budget`` is the number of tokens to output and
    defaults to the total number of input tokens.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 14
    seed: int = 0


def count_tokens(text: Column | str) -> Column:
    """Count whitespace-separated tokens, returning 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(r"\S+")).cast("bigint")


def compute_source_weights(
    source_totals: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota`` columns to per-source token totals.

    Expects one row per source, with positive ``tokens``. Raises a ValueError if even the natural
    distribution cannot fill the budget within ``max_epochs``.
    """
    available = source_totals.agg(F.sum("tokens")).first()[0] or 0
    budget = available if config.budget is None else config.budget
    if available and budget > config.max_epochs * available:
        raise ValueError(
            f"{budget} tokens take over {config.max_epochs} epochs of {available}"
        )
    exponent = _bisect_exponent(source_totals, budget, config)
    raw_weight = F.pow("tokens", exponent)
    weight = raw_weight / F.lit(source_totals.agg(F.sum(raw_weight)).first()[0]).cast(
        "double"
    )
    quota = F.least(
        F.round(weight * budget), F.floor(config.max_epochs * F.col("tokens"))
    )
    return source_totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota.cast("bigint")}
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    tokens_col: str = "n_tokens",
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Resample documents by source weight, returning one row per read with five added columns.

    ``exponent`` and ``weight`` come from the document's source. ``epoch`` is zero-based, ``block``
    is the block index within the source, and ``position`` (0 to 1) is the fraction of the source's
    quota that precedes the row. Ordering by position keeps the sources in proportion throughout.
    A document is included if it starts within the quota, so a source overshoots its quota by less
    than one document.

    A null source is treated as its own source. Documents with a null or non-positive token count
    are dropped. Each row counts as a document, including duplicates and rows with a null id.
    """
    doc_col, plan_col, reads_col, read_col = (
        unique_column_name(docs, name) for name in ("doc", "plan", "reads", "read")
    )
    metadata = F.struct(
        F.struct(F.col(source_col).alias("name")).alias("source"),
        F.col(tokens_col).cast("bigint").alias("tokens"),
        F.xxhash64(F.lit(config.seed), id_col, tokens_col).alias("draw"),
    )
    # Token counting can be expensive, and a pushed-down row filter would evaluate it a second time.
    non_empty = F.filter(F.array(metadata), lambda x: x["tokens"] > 0)
    valid_docs = docs.withColumn(doc_col, F.explode(non_empty))
    plans, schedule = _plan_reads(valid_docs.select(f"{doc_col}.*"), config)

    block_col = unique_column_name(docs, "block")
    offset_col = unique_column_name(docs, "before")
    doc = F.col(doc_col)
    plan = F.col(plan_col)
    read = F.col(read_col)
    plans = with_join_hint(plans.select(F.struct("*").alias(plan_col)))
    block_window = Window.partitionBy(block_col).orderBy(doc["draw"])
    preceding_tokens = F.sum(doc["tokens"]).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = read["start"] + F.col(offset_col)
    return (
        valid_docs.join(plans, doc["source"] == plan["source"])
        .withColumn(block_col, _block_key(doc["source"], doc["draw"], plan["blocks"]))
        .withColumn(offset_col, F.zeroifnull(preceding_tokens))
        .join(schedule.toDF(block_col, reads_col), block_col)
        .withColumn(read_col, F.explode(reads_col))
        .where(start < plan["quota"])
        .withColumns(
            {
                "exponent": plan["exponent"],
                "weight": plan["weight"],
                "epoch": read["epoch"],
                "block": F.col(block_col)["number"],
                "position": start / plan["quota"],
            }
        )
        .drop(doc_col, plan_col, reads_col, read_col, block_col, offset_col)
    )


def _bisect_exponent(source_totals: DataFrame, budget: int, config: MixConfig) -> float:
    """Find the smallest exponent within the entropy and epoch limits, or 1 if there is none.

    Bisection works because entropy and the maximum epoch count both decrease as the exponent grows.
    """
    raw_weight = F.pow("tokens", "exponent")
    total = F.sum(raw_weight)
    entropy = F.log(total) - F.sum(raw_weight * F.log(raw_weight)) / total
    max_source_epochs = budget * F.max(raw_weight / F.col("tokens")) / total
    target_entropy = config.target_entropy * F.log(F.count("*"))
    exceeds_limits = (entropy > target_entropy - 1e-12) | (
        max_source_epochs > config.max_epochs
    )

    low, high, num_intervals = 0.0, 1.0, 1 << _HALVINGS_PER_PASS
    for _ in range(_PASSES):
        midpoints = [
            low + (high - low) * i / num_intervals for i in range(1, num_intervals)
        ]
        candidates = source_totals.select(
            "tokens", F.explode(F.lit(midpoints)).alias("exponent")
        )
        is_too_low = dict(candidates.groupBy("exponent").agg(exceeds_limits).collect())
        for _ in range(_HALVINGS_PER_PASS):
            middle = (low + high) / 2
            low, high = (
                (middle, high) if is_too_low.get(middle, True) else (low, middle)
            )
    return high


def _block_key(source: Column, doc_hash: Column, num_blocks: Column) -> Column:
    return F.struct(
        source.alias("source"), F.pmod(doc_hash, num_blocks).alias("number")
    )


def _plan_reads(doc_sizes: DataFrame, config: MixConfig) -> tuple[DataFrame, DataFrame]:
    """Build a sampling plan for each source and a read schedule for each block.

    ``doc_sizes`` has one (source, tokens, draw) row per document. Each scheduled read holds an
    epoch and the token offset at which the block starts in its source's output.
    """
    with scratch_tables(doc_sizes.sparkSession) as materialize:
        doc_sizes = materialize(doc_sizes)
        source_totals = materialize(
            doc_sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
        )
        counts = {
            "blocks": F.ceil(F.col("tokens") / config.block_tokens),
            "epochs": F.ceil(F.col("quota") / F.col("tokens")).cast("int"),
        }
        plans = materialize_parquet(
            compute_source_weights(source_totals, config)
            .withColumns(counts)
            .drop("tokens")
        )

        block = _block_key(F.col("source"), F.col("draw"), F.col("blocks")).alias(
            "block"
        )
        block_epochs = (
            doc_sizes.join(with_join_hint(plans.where(F.col("quota") > 0)), "source")
            .groupBy("source", "epochs", block)
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
            .withColumn("turn", F.xxhash64(F.lit(config.seed), "block", "epoch"))
        )
        order_cols = ["epoch", "turn", "block"]
        block_offsets = with_running_aggregates(
            materialize(block_epochs),
            ["source"],
            order_cols,
            start=sum_before("tokens"),
        )
        reads = F.collect_list(F.struct("epoch", "start")).alias("reads")
        return plans, materialize_parquet(block_offsets.groupBy("block").agg(reads))
