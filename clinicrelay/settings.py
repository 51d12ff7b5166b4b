"""Service settings, read from command-line arguments or environment variables."""

import argparse
import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any

from clinicrelay.functions.codes import TOPIC_PATTERN
from clinicrelay.operators.eligibility import MAX_AGE_HOURS, PRIME_TOPIC
from clinicrelay.operators.routing import DEAD_LETTER_TOPIC

# A secondary network of facilities publishes each routed feed under this prefix.
SECONDARY_TOPIC_PREFIX = "dfz-"
CLOCKS = ("wall", "arrival")


class SettingsError(ValueError):
    """Raised when missing or invalid settings prevent the service from starting."""


def with_secondary_topics(*topics: str) -> tuple[str, ...]:
    """Return the topics, followed by their prefixed equivalents for the secondary network."""
    return (*topics, *(SECONDARY_TOPIC_PREFIX + topic for topic in topics))


def _setting_field(help_text: str, default: Any = None, secret: bool = False) -> Any:
    return field(default=default, repr=not secret, metadata={"meaning": help_text})


@dataclass(frozen=True)
class ServiceSettings:
    """Validated settings. A field ``dlq_topic`` is set by ``--dlq-topic`` or ``$DLQ_TOPIC``."""

    prescription_topic: str = _setting_field("feed of prescriptions (required)")
    patient_profile_topic: str = _setting_field("feed of patient profiles (required)")
    dispensation_ack_topic: str = _setting_field("feed of acknowledgements (required)")
    dispensation_topic: str = _setting_field("feed of dispensations", "dispensations")
    dispensation_prime_topic: str = _setting_field(
        "output for eligible dispensations", PRIME_TOPIC
    )
    dlq_topic: str = _setting_field(
        "output for messages that cannot be routed", DEAD_LETTER_TOPIC
    )
    bootstrap_servers: str | None = _setting_field(
        "Kafka brokers, as host:port,host:port"
    )
    jaas_config: str | None = _setting_field(
        "Kafka login; best kept off the command line", secret=True
    )
    kafka_options: str | None = _setting_field(
        "other connector options, as a JSON object", secret=True
    )
    group_id_prefix: str = _setting_field(
        "how the names of Kafka consumer groups start", "clinicrelay"
    )
    time_header: str | None = _setting_field(
        "name of a Kafka header for the source record's time"
    )
    source_path: str | None = _setting_field(
        "read Parquet feeds from this folder or glob, not Kafka"
    )
    output_dir: str | None = _setting_field("write topic folders here, not to Kafka")
    trace_dir: str | None = _setting_field(
        "record here what is dropped, dead-lettered or cleaned"
    )
    archive_dir: str | None = _setting_field(
        "store every message that is read here, untouched"
    )
    progress_dir: str | None = _setting_field(
        "where progress is saved; by default under the output folder or spark.checkpoint.dir"
    )
    prime_clock: str = _setting_field(
        "the clock for a dispensation's age: wall or arrival", "wall"
    )
    max_age_hours: int = _setting_field("oldest dispensation to forward", MAX_AGE_HOURS)
    trigger_interval: str | None = _setting_field(
        "time between batches; by default 100 milliseconds, or 1 minute if files are written"
    )

    def __post_init__(self) -> None:
        errors = self._topic_problems() + self._endpoint_problems()
        if self.prime_clock not in CLOCKS:
            errors.append(f"PRIME_CLOCK must be one of {', '.join(CLOCKS)}")
        if self.max_age_hours < 0:
            errors.append("MAX_AGE_HOURS must not be negative")
        if self.connector_options() is None:
            errors.append("KAFKA_OPTIONS must be a JSON object")
        if errors:
            raise SettingsError("; ".join(errors))

    @property
    def routed_topics(self) -> tuple[str, ...]:
        """The six source topics that are routed to facilities."""
        return with_secondary_topics(
            self.prescription_topic,
            self.patient_profile_topic,
            self.dispensation_ack_topic,
        )

    @property
    def batch_interval(self) -> str:
        """The trigger interval. Each micro-batch adds a file to every folder it writes to."""
        writes_files = self.output_dir or self.trace_dir or self.archive_dir
        return self.trigger_interval or (
            "1 minute" if writes_files else "100 milliseconds"
        )

    def connector_options(self) -> dict[str, str] | None:
        """Parse ``kafka_options`` into string values, or return None if it is not a JSON object."""
        try:
            options = json.loads(self.kafka_options or "{}").items()
        except (ValueError, AttributeError):
            return None
        return {
            key: value if isinstance(value, str) else json.dumps(value)
            for key, value in options
        }

    @classmethod
    def add_arguments(
        cls, parser: argparse.ArgumentParser, environment: Mapping[str, str]
    ) -> None:
        """Add a CLI option per setting. Precedence: argument, environment variable, default."""
        for setting in fields(cls):
            env_var = setting.name.upper()
            default_help = (
                "" if setting.default is None else f", then {setting.default}"
            )
            parser.add_argument(
                "--" + setting.name.replace("_", "-"),
                type=int if setting.type is int else str,
                default=environment.get(env_var) or setting.default,
                metavar="VALUE",
                help=f"{setting.metadata['meaning']} [${env_var}{default_help}]",
            )

    @classmethod
    def from_arguments(cls, args: argparse.Namespace) -> "ServiceSettings":
        """Build settings from parsed command-line arguments."""
        return cls(
            **{setting.name: getattr(args, setting.name) for setting in fields(cls)}
        )

    def _topic_problems(self) -> list[str]:
        errors = []
        for name in (
            setting.name for setting in fields(self) if setting.name.endswith("_topic")
        ):
            topic = getattr(self, name)
            if not topic:
                errors.append(f"{name.upper()} is not set")
            elif not re.fullmatch(TOPIC_PATTERN, topic):
                errors.append(f"{name.upper()} is not a valid topic name: {topic!r}")
        if not errors:
            input_topics = {*self.routed_topics, self.dispensation_topic}
            for topic in sorted(
                input_topics & {self.dispensation_prime_topic, self.dlq_topic}
            ):
                errors.append(
                    f"{topic} is both read and written, so its messages would loop"
                )
        return errors

    def _endpoint_problems(self) -> list[str]:
        if self.source_path and self.output_dir:
            return []
        if self.bootstrap_servers:
            return [] if self.jaas_config else ["JAAS_CONFIG is not set"]
        if self.source_path:
            return ["the output is not set: give BOOTSTRAP_SERVERS or OUTPUT_DIR"]
        return ["the source is not set: give BOOTSTRAP_SERVERS or SOURCE_PATH"]
