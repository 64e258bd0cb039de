"""Tests for the ``python -m waybill`` CLI."""

import json

import pytest

from waybill import Job, Kafka, LineFolder
from waybill.__main__ import main


def test_enrich_processes_each_input_file_once(spark, tmp_path):
    source_dir = tmp_path / "in"
    sink_dir = tmp_path / "out"
    source_dir.mkdir()
    command = f"enrich --once --source-folder {source_dir} --sink-folder {sink_dir} --sink-topic clean"
    command += f" --drop envelopes --progress {tmp_path / 'progress'}"

    # The invalid UTF-8 byte and the non-JSON line are synthetic test data.
    (source_dir / "first").write_bytes(b'{"n": "\xff"}\nnot json\n')
    main(command.split())
    (source_dir / "second").write_text('{"n": "error"}\n')
    main(command.split())

    messages = [
        json.loads(row.message)
        for row in LineFolder(str(sink_dir)).read(spark).collect()
    ]
    assert sorted(message["n"] for message in messages) == ["error", "\ufffd"]
    assert {message["destination_topic"] for message in messages} == {"clean"}


def test_passes_options_to_job_and_suppresses_interrupt_only_when_unbounded(
    spark, monkeypatch
):
    run_calls = []

    def fake_run(job, _spark, source, sink, _progress, endless=False):
        run_calls.append(
            (job.name, job.interval, job.settings.version, source, sink, endless)
        )
        raise KeyboardInterrupt

    monkeypatch.setattr(Job, "run", fake_run)
    command = "enrich --progress p --name orders --enrichment-version 2.0 --kafka-option a=b=c"
    main([*command.split(), "--interval", "5 seconds"])
    broker = Kafka(options={"a": "b=c"})
    assert run_calls == [("orders", "5 seconds", "2.0", broker, broker, True)]
    with pytest.raises(KeyboardInterrupt):
        main([*command.split(), "--once"])


def test_run_executes_built_in_job(spark, awkward_tables, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "run",
            "classify_messages",
            "--tables",
            awkward_tables.folder,
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == len(awkward_tables.source_messages)


@pytest.mark.parametrize(("option", "distinct_ids"), [("", 1), ("--unique-ids", 3)])
def test_unique_ids_flag_generates_distinct_message_ids(
    spark, tmp_path, option, distinct_ids
):
    source_dir = tmp_path / "in"
    sink = LineFolder(str(tmp_path / "out"))
    source_dir.mkdir()
    (source_dir / "lines").write_text("{}\n" * 3)
    path_args = f"--source-folder {source_dir} --sink-folder {sink.path} --progress {tmp_path / 'p'}"
    main(f"enrich --once {path_args} {option}".split())
    ids = {json.loads(row.message)["message_id"] for row in sink.read(spark).collect()}
    assert len(ids) == distinct_ids
