"""Fuzzy-join strings by edit distance without comparing all pairs.

Uses the partition filter of Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2012). If a string is split
into k + 1 segments, k edits leave at least one intact, with a bounded shift. An equi-join on
segments therefore finds every match, and the edit distance is computed for those candidates only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEGMENT_KEY = ["_length", "_index", "_segment"]


def edit_distance_join(
    probes: DataFrame,
    probe_col: str,
    reference: DataFrame,
    reference_col: str,
    max_edits: int,
) -> DataFrame:
    """Join probe and reference rows at most ``max_edits`` apart, with the distance in ``edits``."""
    num_segments = max_edits + 1
    reference_segments = (
        reference.withColumn("_length", F.length(reference_col))
        .withColumn("_index", F.explode(F.lit(list(range(num_segments)))))
        .withColumn(
            "_segment", _extract_segment(reference_col, num_segments, shift=F.lit(0))
        )
    )
    probe_segments = (
        probes.withColumn("_place", F.explode(F.lit(_segment_alignments(max_edits))))
        .withColumn("_length", F.length(probe_col) - F.col("_place")[0])
        .withColumn("_index", F.col("_place")[1])
        .withColumn(
            "_segment",
            _extract_segment(probe_col, num_segments, shift=F.col("_place")[2]),
        )
    )
    distance = F.levenshtein(probe_col, reference_col, max_edits)
    return (
        probe_segments.join(reference_segments, _SEGMENT_KEY)
        .select(*probes.columns, *reference.columns, distance.alias("edits"))
        .where(F.col("edits") >= 0)
        .distinct()
    )


def _segment_alignments(max_edits: int) -> list[list[int]]:
    """List the possible alignments of an intact segment as [length delta, segment index, shift].

    At least one intact segment has at most ``index`` edits before it, and the rest after it.
    """
    offsets = range(-max_edits, max_edits + 1)
    return [
        [length_delta, index, shift]
        for length_delta in offsets
        for index in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= index and abs(length_delta - shift) <= max_edits - index
    ]


def _extract_segment(text_col: str, num_segments: int, shift: Column) -> Column:
    start = F.floor(F.col("_index") * F.col("_length") / num_segments).cast("int")
    end = F.floor((F.col("_index") + 1) * F.col("_length") / num_segments).cast("int")
    return F.substring(text_col, start + shift + 1, end - start)
