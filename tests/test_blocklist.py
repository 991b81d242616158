import ipaddress
import json
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tests.compare import get_query_plan, rows, run_sql
from tests.made_up import MILD_THREAT, THREAT, at, create_df, make_log, write
from threatlens.blocklist import active, exports
from threatlens.blocklist.maintenance import ThreatWriteLog
from threatlens.blocklist.store import BlockStore
from threatlens.detection.scoring import score_events
from threatlens.plans import blocklist, inputs, sql
from threatlens.schemas import ARCHIVE_FIELDS, THREAT_FIELDS, WRITE_FIELDS, json_name


def create_entries_df(spark, addresses):
    return create_df(
        spark,
        (write(write_id, 0, address) for write_id, address in enumerate(addresses)),
        WRITE_FIELDS,
    )


def read_exported_records(export_dir, pattern):
    files = sorted(
        Path(export_dir, Path(export_dir, "_current").read_text().strip()).glob(pattern)
    )
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize(
    ("second", "expected"),
    [
        (100, [("A", 0.9375), ("B", 0.9375)]),
        (260, [("A", 0.625), ("B", 0.9375)]),
        (310, [("A", 0.625)]),
        (500, []),
    ],
)
def test_latest_threat_per_ip_blocks_until_ttl_expires(spark, forest, second, expected):
    logs = [
        make_log(1, 0, "A", **THREAT),
        make_log(2, 10, "B", **THREAT),
        make_log(3, 200, "A", **MILD_THREAT),
        make_log(4, 250, "A"),
    ]
    blocked_df = active.block_list_from_threats(
        score_events(create_df(spark, logs, ARCHIVE_FIELDS), forest), at(second)
    )
    assert rows(blocked_df.filter("is_active"), "source_ip", "ml_score") == expected


def test_uninitialized_store_is_empty(spark, tmp_path):
    for store_path in (tmp_path, tmp_path / "store"):
        entries_df = active.read_active_entries(
            spark, store_path, at(0), missing_ok=True
        )
        assert rows(active.active_threat_count(entries_df)) == [(0, False)]
    assert rows(blocklist.active_threats(spark, tmp_path)) == []


@pytest.mark.parametrize(
    "job", [blocklist.blocked_ip_export, blocklist.threat_store_audit]
)
def test_missing_table_raises(spark, tmp_path, job):
    with pytest.raises(AnalysisException):
        job(spark, tmp_path)


def test_readers_use_ttl_set_by_writer(spark, forest, tmp_path):
    logs_by_ttl = {
        3600: [make_log(1, 0, "a", **THREAT), make_log(2, 0, "b", **THREAT)],
        5: [make_log(3, 1, "b", **THREAT)],
    }
    for ttl_seconds, logs in logs_by_ttl.items():
        BlockStore(spark, tmp_path, ttl_seconds).block(
            score_events(create_df(spark, logs, ARCHIVE_FIELDS), forest)
        )
    entries_df = active.read_active_entries(spark, tmp_path, at(600))
    assert rows(entries_df, "store_key", "expires_at") == [("threat:a", at(3600))]


def test_unreachable_store_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        active.read_active_entries(
            spark, tmp_path / "unmounted" / "store", at(0), missing_ok=True
        )


def test_active_threats_pushes_down_key_and_time_filters(spark, data_dir):
    plan = get_query_plan(blocklist.active_threats(spark, data_dir))
    assert "StringStartsWith(store_key,threat:)" in plan
    assert "GreaterThan(written_at," in plan


def test_export_overwrites_previous_unless_read_fails(spark, tmp_path):
    export_dir = tmp_path / "export"
    exports.export_blocked_ips(create_entries_df(spark, ["a", "b"]), export_dir)
    exports.export_blocked_ips(create_entries_df(spark, ["c"]), export_dir)
    (tmp_path / "damaged.parquet").write_text("not Parquet at all")
    with pytest.raises(Py4JJavaError):
        exports.export_blocked_ips(
            active.read_active_entries(spark, tmp_path / "damaged.parquet", at(0)),
            export_dir,
        )
    assert read_exported_records(export_dir, "*.json") == [
        {"source_ip": "c", "n_entries": 1}
    ]

    assert exports.export_blocked_ips(
        create_entries_df(spark, []), export_dir
    ).isEmpty()
    assert read_exported_records(export_dir, "*.json") == []


def test_snapshot_pages_contain_all_records_in_key_order(
    spark, data_dir, many_tasks, tmp_path
):
    pages_df = exports.export_snapshot(
        inputs.read_active_entries(spark, data_dir), tmp_path, page_size=100
    )
    threats = rows(
        run_sql(data_dir, sql.load_statement("active_threats")),
        "store_key",
        *THREAT_FIELDS,
    )
    records = [
        dict(zip(map(json_name, THREAT_FIELDS), values)) for _, *values in threats
    ]

    expected = []
    for page_no, start in enumerate(range(0, len(records), 100), 1):
        page = records[start : start + 100]
        ips = [record["source_ip"] for record in page]
        documents = ({"count": len(records), "threats": page}, {"blocked_ips": ips})
        expected.append((page_no, len(records), True, ips, *documents))
    assert len(expected) > 2
    assert [
        (*row[:4], json.loads(row[4]), json.loads(row[5])) for row in rows(pages_df)
    ] == expected
    assert read_exported_records(tmp_path, "threats/page_no=2/*.json") == [
        expected[1][4]
    ]
    assert read_exported_records(tmp_path, "blocked_ips/page_no=2/*.json") == [
        expected[1][5]
    ]


def test_empty_snapshot_has_one_page(spark):
    assert rows(
        active.build_threat_snapshot(
            active.paginate_threats(create_entries_df(spark, []))
        )
    ) == [(1, 0, False, [], '{"count":0,"threats":[]}', '{"blocked_ips":[]}')]


def test_snapshot_keeps_unparseable_entries(spark, awkward_dir):
    ((ips, threats_json),) = rows(
        blocklist.threat_snapshot_documents(spark, awkward_dir),
        "blocked_ips",
        "threats_json",
    )
    assert ips == [
        ip
        for _, ip in rows(
            run_sql(awkward_dir, "FROM {{active_entries}}"), "store_key", "source_ip"
        )
    ]
    assert (
        dict.fromkeys(map(json_name, THREAT_FIELDS))
        in json.loads(threats_json)["threats"]
    )


def test_collapse_to_cidrs_matches_stdlib(spark):
    rng = random.Random(5)
    ip_ints = {
        *range(2**24 - 70_000, 2**24 + 300),
        *(rng.randrange(600) for _ in range(900)),
        0,
        2**32 - 1,
    }
    addresses = list(map(ipaddress.IPv4Address, ip_ints))
    records = (
        {"source_ip": str(address)}
        for address in (*addresses, addresses[0], "::1", "1.2.3")
    )
    cidrs_df = active.collapse_to_cidrs(
        create_df(spark, records, {"source_ip": "string"})
    )
    networks = ipaddress.collapse_addresses(addresses)
    assert rows(cidrs_df) == sorted(
        (str(network), network.prefixlen, network.num_addresses) for network in networks
    )


@pytest.mark.parametrize("n_keys", [0, 3, 5_000])
def test_block_filter_size_is_bounded(spark, tmp_path, n_keys):
    assert (
        exports.export_block_filter(
            create_entries_df(spark, map(str, range(n_keys))), tmp_path
        )
        <= 4 * n_keys + 4_096
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "data_dir"])
def test_block_filter_has_no_false_negatives(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    results = rows(blocklist.approx_block_filter(spark, input_dir))
    blocked_ips = {
        address
        for (address,) in rows(
            run_sql(input_dir, "SELECT store_key[8:] FROM {{active_entries}}")
        )
    }
    expected_counts = run_sql(
        input_dir,
        "SELECT source_ip, count(*) FROM http_logs WHERE source_ip IS NOT NULL GROUP BY ALL",
    )
    false_positive_flags = [
        is_match for ip, _, is_match in results if ip not in blocked_ips
    ]

    assert [row[:2] for row in results] == rows(expected_counts)
    assert {is_match for ip, _, is_match in results if ip in blocked_ips} == {True}
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags)


@pytest.mark.parametrize("tables", ["awkward_dir", "data_dir"])
def test_threat_store_merge_matches_reference_upsert(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    writes = rows(
        inputs.store_writes(spark, input_dir),
        "written_at",
        "write_id",
        "store_key",
        "store_value",
    )
    existing = {key: ("kept", timestamp, value) for timestamp, _, key, value in writes}
    expected = dict(existing)
    for timestamp, _, *values in rows(
        inputs.read_scored_archive(spark, input_dir),
        "received_at",
        "log_id",
        *THREAT_FIELDS,
    ):
        record = dict(zip(map(json_name, THREAT_FIELDS), values))
        key = f"threat:{record['source_ip']}"
        if (
            record["is_threat"]
            and record["source_ip"] is not None
            and (key not in existing or timestamp >= existing[key][1])
        ):
            expected[key] = (
                "replaced" if key in existing else "inserted",
                timestamp,
                record,
            )

    merged = rows(
        blocklist.threat_store_merge(spark, input_dir),
        "store_key",
        "merge_action",
        "written_at",
        "store_value",
    )
    actual = [
        (key, (action, timestamp, value if action == "kept" else json.loads(value)))
        for key, action, timestamp, value in merged
    ]
    assert actual == sorted(expected.items())


def test_merge_is_idempotent_and_expired_entries_can_be_dropped(
    spark, forest, tmp_path
):
    store = BlockStore(spark, tmp_path)
    store.import_writes(
        create_df(spark, [write(1, 10, "tie"), write(2, 50, "newer")], WRITE_FIELDS)
    )
    logs = (
        make_log(log_id, 10, address, **THREAT)
        for log_id, address in enumerate(["tie", "newer", "new"])
    )
    scored_df = score_events(create_df(spark, logs, ARCHIVE_FIELDS), forest)

    actions = rows(store.merge(scored_df), "store_key", "merge_action")
    assert actions == [
        ("threat:new", "inserted"),
        ("threat:newer", "kept"),
        ("threat:tie", "replaced"),
    ]
    after_first_merge = rows(store.read())
    store.merge(scored_df)
    assert rows(store.read()) == after_first_merge

    assert rows(active.read_active_entries(spark, tmp_path, at(310)), "store_key") == [
        ("threat:newer",)
    ]
    store.drop_expired(at(310))
    assert rows(store.versions(), "store_key") == [("threat:newer",)]


def test_prune_keeps_only_active_entries_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    writes_df = inputs.store_writes(spark, awkward_dir)
    now = at(5400)
    threat_log = ThreatWriteLog(spark, tmp_path)
    threat_log.load(writes_df)
    threat_log.prune(now)

    expected = rows(active.get_active_entries(writes_df, now), *WRITE_FIELDS)
    files = sorted(tmp_path.rglob("*.parquet"))
    assert rows(threat_log.read(), *WRITE_FIELDS) == expected
    assert rows(spark.read.parquet(*map(str, files)), *WRITE_FIELDS) == expected

    ThreatWriteLog(spark, tmp_path).prune(now)
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_prune_keeps_future_dated_writes(spark, tmp_path):
    threat_log = ThreatWriteLog(spark, tmp_path)
    threat_log.load(
        create_df(
            spark,
            [write(1, 0, "a"), write(2, 10, "a"), write(3, 900, "a")],
            WRITE_FIELDS,
        )
    )
    assert rows(threat_log.prune(at(20))) == [
        (at(0), 2, 1, 0, 0, 1, False),
        (at(900), 1, 0, 0, 0, 1, False),
    ]
    assert rows(threat_log.read(), "write_id") == [(2,), (3,)]
