import pytest

from clinicrelay.cli import main
from clinicrelay.plans.catalog import discover_jobs
from clinicrelay.sources.folders import TopicFolders
from tests.support.messages import dispensation, make_message, make_record, records
from tests.support.tables import append_parquet_file, write_tables

TOPIC_ENV = {
    "PRESCRIPTION_TOPIC": "rx",
    "PATIENT_PROFILE_TOPIC": "profiles",
    "DISPENSATION_ACK_TOPIC": "acks",
}
PATH_ENV = {"SOURCE_PATH": "in", "OUTPUT_DIR": "out"}


@pytest.mark.parametrize(
    ("environment", "complaint"),
    [
        (PATH_ENV, "PRESCRIPTION_TOPIC is not set"),
        (
            TOPIC_ENV | PATH_ENV | {"DISPENSATION_ACK_TOPIC": ""},
            "DISPENSATION_ACK_TOPIC is not set",
        ),
        (TOPIC_ENV, "the source is not set"),
        (TOPIC_ENV | {"SOURCE_PATH": "in"}, "the output is not set"),
        (
            TOPIC_ENV | {"BOOTSTRAP_SERVERS": "broker.invalid:9092"},
            "JAAS_CONFIG is not set",
        ),
        (
            TOPIC_ENV | PATH_ENV | {"DLQ_TOPIC": "a,b"},
            "DLQ_TOPIC is not a valid topic name",
        ),
        (TOPIC_ENV | PATH_ENV | {"DLQ_TOPIC": "dfz-rx"}, "would loop"),
        (TOPIC_ENV | PATH_ENV | {"PRIME_CLOCK": "sun"}, "PRIME_CLOCK must be"),
        (
            TOPIC_ENV | PATH_ENV | {"KAFKA_OPTIONS": "[1]"},
            "KAFKA_OPTIONS must be a JSON object",
        ),
        (TOPIC_ENV | PATH_ENV | {"MAX_AGE_HOURS": "-1"}, "must not be negative"),
    ],
)
def test_serve_rejects_invalid_config(capsys, environment, complaint):
    with pytest.raises(SystemExit) as exc_info:
        main(["serve"], environment)
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err


def test_serve_prefers_cli_args_over_env_and_resumes_from_checkpoint(
    spark, tmp_path, caplog
):
    source_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    environment = TOPIC_ENV | {
        "SOURCE_PATH": str(source_dir),
        "DLQ_TOPIC": "overridden",
    }

    def serve_and_collect():
        main(
            [
                "serve",
                "--catch-up",
                "--output-dir",
                output_dir,
                "--dlq-topic",
                "rejects",
            ],
            environment,
        )
        return sorted(
            TopicFolders(output_dir).read(spark).select("msg_offset", "topic").collect()
        )

    append_parquet_file(
        source_dir,
        [
            make_record(0, make_message("A"), "dfz-rx"),
            make_record(1, make_message("A"), "RX"),
        ],
    )
    assert serve_and_collect() == [(0, "h-A_m-PR")]
    future_message = dispensation(time="2999-01-01 00:00:00")
    append_parquet_file(
        source_dir,
        [
            make_record(2, None, "acks"),
            make_record(3, future_message, "dispensations"),
            make_record(4, future_message, "dfz-dispensations"),
            make_record(5, dispensation(), "dispensations"),
        ],
    )
    assert serve_and_collect() == [
        (0, "h-A_m-PR"),
        (2, "rejects"),
        (3, "dispensations-prime"),
    ]

    main(["compact", output_dir])
    assert serve_and_collect() == [
        (0, "h-A_m-PR"),
        (2, "rejects"),
        (3, "dispensations-prime"),
    ]
    main(
        [
            "expire",
            output_dir,
            "--retention-days",
            "1",
            "--as-of",
            "2024-03-01 12:00:01",
        ]
    )
    assert serve_and_collect() == []
    assert "routing batch 0: passed=1" in caplog.text


def test_job_accepts_parameters_as_cli_options(spark, tmp_path):
    payloads = [
        dispensation(time="2020-01-01 10:00:00"),
        dispensation(time="2020-01-01 09:59:59"),
    ]
    data_dir = write_tables(tmp_path, dispensations=records(payloads))
    output_dir = str(tmp_path / "saved")
    options = [
        "--as-of",
        "2020-01-01 12:00",
        "--max-age-hours",
        "2",
        "--save",
        output_dir,
    ]
    main(["run", "filter_eligible", data_dir, *options])
    assert [
        row.msg_value for row in spark.read.parquet(output_dir).collect()
    ] == payloads[:1]


def test_every_job_is_listed_with_a_description(capsys):
    main(["jobs"])
    descriptions_by_job = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions_by_job) == list(discover_jobs())
    assert all(
        description.endswith(".") for description in descriptions_by_job.values()
    )
