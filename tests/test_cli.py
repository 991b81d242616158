import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.compare import rows
from tests.made_up import THREAT, Inbox, at, make_log, make_message, write_tables
from threatlens import cli
from threatlens.ingest.quarantine import EventTable
from threatlens.plans.catalog import JOBS
from threatlens.sources.tables import table_path
from threatlens.streaming.watchers import MONITORS
from threatlens.traffic.windows import WindowStatsTable


@pytest.fixture
def command(spark):
    def run(*args, **options):
        flags = [
            part
            for name, value in options.items()
            for part in (f"--{name}", str(value))
        ]
        cli.main([*args, *flags], spark)

    return run


def test_end_to_end_from_training_to_firewall_export(
    command, data_dir, tmp_path, capsys
):
    logs = [
        make_log(1, 0, "192.0.2.1", **THREAT),
        make_log(2, 400, "192.0.2.2", **THREAT),
        make_log(3, 401, "192.0.2.3"),
    ]
    tables_dir = write_tables(tmp_path, {"http_logs": logs})
    now = at(402).isoformat()
    model_dir = tmp_path / "model"
    topic_dir = tmp_path / "topic"
    store_dir = tmp_path / "store"

    command("train", samples=table_path(data_dir, "training_samples"), model=model_dir)
    command("publish", logs=table_path(tables_dir, "http_logs"), folder=topic_dir)
    command(
        "monitor",
        "--once",
        folder=topic_dir,
        model=model_dir,
        store=store_dir,
        checkpoint=tmp_path / "saved",
        clock="broker",
    )
    command("prune", store=store_dir, at=now)
    assert f"{store_dir}/commit_no=1/" in capsys.readouterr().out

    command("threats", store=store_dir, at=now, output=tmp_path / "threats")
    assert rows(pq.read_table(tmp_path / "threats"), "store_key") == [
        ("threat:192.0.2.2",)
    ]

    command("board", store=store_dir, at=now, zone="Europe/Berlin")
    assert "01:06:40" in capsys.readouterr().out

    command("export", "networks", store=store_dir, at=now, to=tmp_path / "export")
    exported = "".join(
        file.read_text()
        for file in Path(capsys.readouterr().out.strip()).glob("*.json")
    )
    assert json.loads(exported)["cidr"] == "192.0.2.2/32"


def test_exports_long_ttl_block_and_preserves_export_on_invalid_store(
    command, tmp_path
):
    tables_dir = write_tables(tmp_path, {})
    inbox = Inbox(tmp_path / "topic")
    store_dir = tmp_path / "store"
    export_dir = tmp_path / "export"

    def monitor_and_export(*batches):
        options = {
            "model": table_path(tables_dir, "forest_nodes"),
            "checkpoint": tmp_path / "saved",
            "partitions": 1,
        }
        inbox.add(*batches)
        command(
            "monitor",
            "--once",
            folder=inbox.folder,
            store=store_dir,
            clock="broker",
            ttl=3600,
            **options,
        )
        command("export", "ips", store=store_dir, at=at(600).isoformat(), to=export_dir)

    def read_export():
        current_dir = export_dir / (export_dir / "_current").read_text().strip()
        return "".join(file.read_text() for file in current_dir.glob("*.json"))

    monitor_and_export()
    assert read_export() == ""
    monitor_and_export([make_message(1, 0, "192.0.2.1", **THREAT)])
    (tmp_path / "empty").mkdir()
    for invalid_store in (
        tmp_path / "stroe",
        tmp_path / "empty",
        table_path(tables_dir, "forest_nodes"),
    ):
        with pytest.raises((AnalysisException, ValueError)):
            command("export", "ips", store=invalid_store, to=export_dir)
    assert json.loads(read_export())["source_ip"] == "192.0.2.1"


@pytest.mark.parametrize("watcher", MONITORS)
def test_watch_writes_output_for_each_monitor(command, awkward_dir, tmp_path, watcher):
    threat_messages = [make_message(offset, 0, **THREAT) for offset in range(10)]
    topic_dir = (
        Inbox(tmp_path / "topic").add([*threat_messages, make_message(10, 100)]).folder
    )
    model_path = table_path(awkward_dir, "forest_nodes")
    output_dir = tmp_path / "output"
    command(
        "watch",
        watcher,
        "--once",
        folder=topic_dir,
        model=model_path,
        to=output_dir,
        checkpoint=tmp_path / "at",
        partitions=2,
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in output_dir.rglob("*.parquet"))
        > 0
    )


def test_backfill(spark, command, awkward_dir, tmp_path):
    command(
        "backfill",
        logs=table_path(awkward_dir, "http_logs"),
        load="first",
        table=tmp_path,
    )
    assert not WindowStatsTable(spark, tmp_path).read().isEmpty()


def test_ingest(spark, command, awkward_dir, tmp_path):
    command("ingest", messages=table_path(awkward_dir, "log_messages"), table=tmp_path)
    assert not EventTable(spark, tmp_path).quarantine().isEmpty()


def test_run_lists_and_executes_jobs(command, awkward_dir, capsys):
    with pytest.raises(SystemExit):
        command("run", "--help")
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)

    command("run", "active_threat_count", data=awkward_dir)
    assert "threat_count" in capsys.readouterr().out
