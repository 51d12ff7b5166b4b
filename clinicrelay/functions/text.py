"""String helpers. Senders pad with spaces and control characters; a no-break space is not blank."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicrelay.functions.columns import as_column


def padded_pattern(pattern: str) -> str:
    """Build an anchored regex that matches ``pattern`` with optional surrounding padding."""
    return rf"\A[\x00-\x20]*+{pattern}[\x00-\x20]*+\z"


def is_blank(text: Column | str) -> Column:
    """Return whether the string is null or contains only characters up to U+0020. Never null."""
    return ~F.rlike(text, F.lit(r"[^\x00-\x20]")).eqNullSafe(True)


def null_if_blank(text: Column | str) -> Column:
    """Return the string untrimmed, or null if it is blank."""
    return F.when(~is_blank(text), as_column(text))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 hash, used in place of the full string in shuffles and state."""
    return F.unhex(F.sha2(text, 256))


def byte_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length as a bigint, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
