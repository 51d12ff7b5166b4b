"""Jobs that decode messages into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.operators import decoding
from clinicrelay.plans.inputs import read_dispensation_feed, read_routed_feeds
from clinicrelay.schemas import DISPENSATION_FIELDS, HEADER_FIELDS, POSITION_COLUMNS


def decode_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the seven header fields of each routed-feed message, or report an error status."""
    decoded = decoding.decode_headers(read_routed_feeds(spark, data_dir))
    return decoded.select(*POSITION_COLUMNS, "status", *HEADER_FIELDS.values())


def capture_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each routed-feed message's undeclared top-level body fields, one row per field."""
    fields = decoding.extract_extra_fields(read_routed_feeds(spark, data_dir))
    return fields.select(
        *POSITION_COLUMNS, "field_name", "json_type", "string_value", "value_json"
    )


def decode_dispensations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the header and body fields of each dispensation, or report an error status."""
    return decoding.decode_dispensations(
        read_dispensation_feed(spark, data_dir)
    ).select(
        *POSITION_COLUMNS,
        "status",
        *HEADER_FIELDS.values(),
        *DISPENSATION_FIELDS.values(),
        F.array_size("drugs").alias("drug_count"),
    )


def decode_drug_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the drug arrays of parsable dispensations into one typed row per element."""
    decoded = decoding.decode_dispensations(read_dispensation_feed(spark, data_dir))
    return decoding.drug_lines(decoded.select(*POSITION_COLUMNS, "drugs"))
