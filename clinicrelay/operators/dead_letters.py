"""Unwrap, replay and sample dead letters, and summarize their error patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicrelay.algorithms.lookups import join_lookup
from clinicrelay.algorithms.ordering import top_n_per_key
from clinicrelay.functions.codes import destination_of
from clinicrelay.functions.columns import most_frequent
from clinicrelay.functions.diagnosis import breakage, error_template
from clinicrelay.functions.letters import (
    is_letter,
    extract_error_text,
    extract_original_message,
)
from clinicrelay.operators.decoding import with_column_computed_once
from clinicrelay.operators.facilities import build_mfl_code_lookup
from clinicrelay.operators.routing import (
    CODE_REASONS,
    decide_routes,
    get_rejected_messages,
)
from clinicrelay.schemas import ARRIVAL_ORDER, DELIVERY_COLUMNS, POSITION_COLUMNS
from clinicrelay.storage import materialize_checkpoint

QUARANTINE_TOPIC = "quarantine"
NOT_A_DEAD_LETTER = "(not a letter)"


def unwrap(dead_letters: DataFrame) -> DataFrame:
    """Add ``is_letter`` and, where it is true, ``error_kind``, ``error_text`` and ``original``."""
    payload = F.when(F.col("is_letter"), F.col("msg_value"))
    return (
        dead_letters.withColumn("is_letter", is_letter("msg_value"))
        .withColumns(
            {
                "error_text": extract_error_text(payload),
                "original": extract_original_message(payload),
            }
        )
        .withColumn("error_kind", F.substring_index("error_text", ":", 1))
    )


def replay(dead_letters: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return one delivery per dead letter, with an ``outcome``.

    Original messages are never modified or rewrapped. A message that passes the current checks is
    routed. One that lacks only a usable facility code is repaired if its ``mfl_code`` matches
    exactly one facility. The rest are rejected and sent to the quarantine topic, along with
    unreadable rows, which keep their stored value.
    """
    repair_lookup = build_mfl_code_lookup(facilities).select(
        "mfl_code", destination_of("only_code").alias("repaired_topic")
    )
    is_repairable = F.col("reason").isin(*CODE_REASONS) & F.isnotnull("repaired_topic")
    outcome = (
        F.when(~F.col("is_letter"), "unreadable")
        .when(F.isnull("reason"), "routed")
        .when(is_repairable, "repaired")
        .otherwise("rejected")
    )
    topic = (
        F.when(F.isnull("reason"), F.col("destination"))
        .when(is_repairable, F.col("repaired_topic"))
        .otherwise(QUARANTINE_TOPIC)
    )
    return (
        _reevaluate_routing(dead_letters.dropDuplicates(POSITION_COLUMNS))
        .join(repair_lookup, "mfl_code", "left")
        .withColumns(
            {
                "outcome": outcome,
                "topic": topic,
                "msg_key": topic,
                "msg_value": F.when(F.col("is_letter"), F.col("msg_value")).otherwise(
                    F.col("stored_value")
                ),
                "reason": F.when(outcome == "rejected", F.col("reason")),
            }
        )
        .select(*DELIVERY_COLUMNS, "outcome", F.lit("replay").alias("delivered_by"))
    )


def sample_rejects(feeds: DataFrame, per_stratum: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform sample of rejected records, stratified by feed and reason.

    Records are sampled by a hash of their position, so the result is independent of input order
    and partitioning. Counting and sampling use positions only; a second scan fetches the payloads
    of the sampled records.
    """
    stratum = ["source_topic", "reason"]
    rejects = materialize_checkpoint(
        get_rejected_messages(feeds).select(*POSITION_COLUMNS, "reason").distinct()
    )
    stratum_sizes = rejects.groupBy(*stratum).agg(F.count("*").alias("stratum_size"))
    sampled = top_n_per_key(
        rejects, stratum, _sampling_order(seed), per_stratum, "pick"
    ).join(stratum_sizes, stratum)
    payloads = feeds.select(*POSITION_COLUMNS, F.col("msg_value").alias("original"))
    return (
        join_lookup(payloads, sampled, POSITION_COLUMNS, "inner")
        .select(
            *stratum, "pick", "stratum_size", "msg_partition", "msg_offset", "original"
        )
        .distinct()
    )


def summarize_error_patterns(
    dead_letters: DataFrame, max_examples: int = 3
) -> DataFrame:
    """Group dead letters by error template and by the defect in the original message.

    Each pattern includes its share of all dead letters, its time range, its most frequent sending
    application, and up to ``max_examples`` examples as JSON. Duplicate rows are counted once.
    """
    pattern_keys = ["template", "breakage"]
    # A malformed message cannot be decoded, but a regex can usually still extract the sender.
    sender = F.regexp_extract(
        "msg_value", r"""sendingApplication\W+?:\s*\\?["']([^"'\\]+)""", 1
    )
    errors = materialize_checkpoint(
        _reevaluate_routing(dead_letters)
        .select(
            *ARRIVAL_ORDER,
            "error_text",
            F.coalesce(error_template("error_text"), F.lit(NOT_A_DEAD_LETTER)).alias(
                "template"
            ),
            F.when(F.col("is_letter"), breakage(F.col("msg_value"), F.col("reason")))
            .otherwise("unreadable_letter")
            .alias("breakage"),
            F.nullif(sender, F.lit("")).alias("sender"),
        )
        .distinct()
    )
    pattern_stats = (
        errors.groupBy(*pattern_keys, "sender")
        .agg(
            F.count("*").alias("letters"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .groupBy(*pattern_keys)
        .agg(
            F.sum("letters").alias("letters"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.count("sender").alias("senders"),
            most_frequent("sender", "letters").alias("top_sender"),
        )
        .withColumn("share", F.col("letters") / errors.select(F.count("*")).scalar())
    )
    example_list = F.sort_array(
        F.collect_list(F.struct(*POSITION_COLUMNS, "error_text"))
    )
    pattern_examples = (
        top_n_per_key(errors, pattern_keys, _sampling_order(0), max_examples, "pick")
        .groupBy(*pattern_keys)
        .agg(F.to_json(example_list).alias("examples"))
    )
    return pattern_stats.join(pattern_examples, pattern_keys)


def _reevaluate_routing(dead_letters: DataFrame) -> DataFrame:
    """Rerun routing on the original messages, keeping each dead letter in ``stored_value``."""
    unwrapped = unwrap(dead_letters).withColumnRenamed("msg_value", "stored_value")
    return decide_routes(
        with_column_computed_once(unwrapped, "msg_value", F.col("original"))
    )


def _sampling_order(seed: int) -> list[Column | str]:
    return [F.xxhash64(F.lit(seed), *POSITION_COLUMNS), *POSITION_COLUMNS]
