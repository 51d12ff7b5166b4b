"""Load test records into DataFrames, Parquet tables and DuckDB."""

import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from clinicrelay.operators.ledger import build_ledger_entries
from tests.support.messages import dispensation, records

FEED_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "msg_partition": pa.int32(),
        "topic": pa.string(),
        "received_at": pa.timestamp("us"),
        "msg_key": pa.string(),
        "msg_value": pa.string(),
        "headers": pa.list_(pa.struct({"key": pa.string(), "value": pa.binary()})),
    }
)


def _make_string_schema(column_names):
    return pa.schema({name: pa.string() for name in column_names.split()})


SCHEMAS = {
    "prescriptions": FEED_SCHEMA,
    "patient_profiles": FEED_SCHEMA,
    "dispensation_acks": FEED_SCHEMA,
    "dispensations": FEED_SCHEMA,
    "dead_letter_backlog": FEED_SCHEMA,
    "facilities": _make_string_schema(
        "hmis_code mfl_code facility_name facility_type district province successor_code"
    ),
    "medications": _make_string_schema(
        "medication_id msl_drug_id drug_name drug_class dose_strength unit_of_measurement"
    ),
}


def write_tables(folder, files=1, **rows_by_table):
    """Write all seven tables as directories of Parquet files. Omitted tables are written empty."""
    for table_name, schema in SCHEMAS.items():
        rows = rows_by_table.get(table_name, [])
        for file_index in range(files):
            append_parquet_file(
                Path(folder) / f"{table_name}.parquet", rows[file_index::files], schema
            )
    return str(folder)


def append_parquet_file(folder, rows, schema=FEED_SCHEMA):
    folder.mkdir(parents=True, exist_ok=True)
    staging_path = folder / f".{uuid.uuid4().hex}"
    pq.write_table(pa.Table.from_pylist(rows, schema), staging_path)
    staging_path.rename(folder / f"part-{len(list(folder.glob('part-*'))):03d}.parquet")


def make_envelope_df(spark, rows):
    table = pa.Table.from_pylist(rows, FEED_SCHEMA)
    df = spark.createDataFrame(
        table, from_arrow_schema(FEED_SCHEMA, prefer_timestamp_ntz=True)
    )
    return df.withColumnRenamed("topic", "source_topic")


def feed(spark, values, **envelope):
    """Build a feed DataFrame from message payloads, with offsets starting at 0."""
    return make_envelope_df(spark, records(values, **envelope))


def make_ledger_df(spark, bodies):
    """Build a ledger DataFrame with one entry per dispensation body."""
    payloads = [
        dispensation(message_id=f"d{i}", **body) for i, body in enumerate(bodies)
    ]
    return build_ledger_entries(feed(spark, payloads))


def collect_sorted_by_offset(df):
    return sorted(df.collect(), key=lambda row: row.msg_offset)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table_name)
    return connection
