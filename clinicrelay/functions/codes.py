"""Sanitise facility codes and derive destination topic names from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Facilities subscribe to h-<code>_m-PR, and a broker accepts names of up to 249 characters.
DESTINATION_PREFIX = "h-"
DESTINATION_SUFFIX = "_m-PR"
MAX_TOPIC_LENGTH = 249
TOPIC_PATTERN = rf"[a-zA-Z0-9-][a-zA-Z0-9._-]{{0,{MAX_TOPIC_LENGTH - 1}}}"


def clean_code(raw_code: Column | str) -> Column:
    """Sanitise a facility code for use in a topic name. Return null if the result is empty.

    Each run of characters other than ASCII letters, digits, dot and hyphen becomes one
    underscore, and dots and underscores are stripped from both ends. Case is preserved.
    """
    replaced = F.regexp_replace(raw_code, "[^a-zA-Z0-9.-]+", "_")
    return F.nullif(F.btrim(replaced, F.lit("._")), F.lit(""))


def destination_name(code: Column | str) -> Column:
    """Return the topic name for a sanitised facility code, or null if the code is null."""
    return F.concat(F.lit(DESTINATION_PREFIX), code, F.lit(DESTINATION_SUFFIX))


def is_valid_topic(topic: Column | str) -> Column:
    """Return whether a broker would accept the topic name. Never null."""
    return F.rlike(topic, F.lit(rf"\A{TOPIC_PATTERN}\z")).eqNullSafe(True)


def destination_of(raw_code: Column | str) -> Column:
    """Return the destination topic for a raw facility code, or null if it would be rejected."""
    topic = destination_name(clean_code(raw_code))
    return F.when(is_valid_topic(topic), topic)


def folded_name(topic: Column | str) -> Column:
    """Normalise a topic name to match systems that ignore case and treat dots as underscores."""
    return F.translate(F.lower(topic), ".", "_")
