"""A file-backed data source with the same schema and options as Spark's Kafka connector.

Input records are read from ``in.pickle``. Each producer task writes its options and its records,
in order, to a separate file.
"""

import pickle
import uuid
from pathlib import Path

from pyspark.sql import datasource


def make_fake_connector():
    """Return the data source class. Classes are local so Spark pickles them by value for workers."""

    class Consumer(datasource.DataSourceStreamReader):
        def __init__(self, options):
            folder = Path(options["folder"])
            (folder / f"consumer-{uuid.uuid4().hex}").write_bytes(pickle.dumps(options))
            topics = options["subscribe"].split(",")
            input_records = pickle.loads((folder / "in.pickle").read_bytes())
            self.records = [record for record in input_records if record[0] in topics]

        def initialOffset(self):
            return {"read": 0}

        def latestOffset(self):
            return {"read": len(self.records)}

        def partitions(self, start, end):
            records_by_partition = {}
            for record in self.records[start["read"] : end["read"]]:
                records_by_partition.setdefault(record[:2], []).append(record)
            return [
                datasource.InputPartition(records)
                for records in records_by_partition.values()
            ]

        def read(self, partition):
            yield from partition.value

    class Producer(datasource.DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, iterator):
            task_output = (
                self.options,
                [row.asDict(recursive=True) for row in iterator],
            )
            Path(self.options["folder"], f"sent-{uuid.uuid4().hex}").write_bytes(
                pickle.dumps(task_output)
            )
            return datasource.WriterCommitMessage()

    class Connector(datasource.DataSource):
        @classmethod
        def name(cls):
            return "fake_broker"

        def schema(self):
            return (
                "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, "
                "value BINARY, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
            )

        def streamReader(self, schema):
            return Consumer(dict(self.options))

        def writer(self, schema, overwrite):
            return Producer(dict(self.options))

    return Connector


def write_input_records(folder, records):
    (folder / "in.pickle").write_bytes(pickle.dumps(records))


def load(folder, pattern):
    return [pickle.loads(path.read_bytes()) for path in folder.glob(pattern)]
