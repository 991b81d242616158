"""Test data builders. All IP addresses, attack payloads and corrupted text are synthetic."""

import json
import os
import random
import time
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timedelta, timezone
from itertools import accumulate, count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from threatlens.schemas import LOG_FIELDS, MESSAGE_FIELDS, Fields, to_ddl, json_name
from threatlens.sources.tables import TABLE_FIELDS, table_path

START = datetime(2025, 3, 30, tzinfo=timezone.utc)
HOT_ADDRESS = "192.0.2.77"

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# A tree is either a leaf's threat share or a tuple of (feature, threshold, threat share, left subtree, right subtree).
TREES = {
    "live": [
        ("response_size", 8000, 0.25, ("is_error", 0.5, 0.125, 0.0, 0.75), 1.0),
        ("latency_ms", 100, 0.5, ("response_size", 1000, 0.25, 0.5, 0.0), 0.875),
    ],
    "candidate": [
        ("is_error", 0.5, 0.5, ("latency_ms", 40.5, 0.25, 0.25, 0.5), 1.0),
        0.5,
    ],
}

# Feature overrides that the live model scores 0.9375, 0.625 and exactly 0.5, respectively. The default event scores 0.
THREAT = {"response_size": 9000, "latency_ms": 200}
MILD_THREAT = {"response_size": 500, "response_status": 401}
BORDERLINE = {"response_size": 9000}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_event(
    seconds: float, source_ip: str | None = HOT_ADDRESS, **overrides: object
) -> dict:
    """Return the ten log fields of a benign request, with optional overrides."""
    defaults = (
        at(seconds).isoformat(),
        source_ip,
        "10.0.0.1",
        "GET",
        "/home",
        "Browser/1",
        200,
        2000,
        50,
        "Normal",
    )
    return {**dict(zip(LOG_FIELDS, defaults)), **overrides}


def as_json(record: Mapping[str, object]) -> str:
    return json.dumps({json_name(name): value for name, value in record.items()})


def make_log(
    log_id: int,
    seconds: float,
    source_ip: str | None = HOT_ADDRESS,
    **overrides: object,
) -> dict:
    return {
        "log_id": log_id,
        "received_at": at(seconds),
        **make_event(seconds, source_ip, **overrides),
    }


def make_message(
    offset: int,
    seconds: float,
    source_ip: str | None = HOT_ADDRESS,
    **overrides: object,
) -> dict:
    payload = as_json(make_event(seconds, source_ip, **overrides)).encode()
    return {
        "partition_no": 0,
        "offset_no": offset,
        "received_at": at(seconds),
        "payload": payload,
    }


def write(write_id: int, seconds: float, address: str, **overrides: object) -> dict:
    record = {
        **make_event(seconds, address),
        "is_error": 0,
        "is_threat": 1,
        "ml_score": 0.75,
    }
    defaults = {"store_key": f"threat:{address}", "store_value": as_json(record)}
    return {"write_id": write_id, "written_at": at(seconds), **defaults, **overrides}


def create_arrow_table(rows: Iterable[dict], fields: Fields) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[data_type] for name, data_type in fields.items()}),
    )


def create_df(spark: SparkSession, rows: Iterable[dict], fields: Fields) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, fields), to_ddl(fields))


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are empty, except for forest_nodes."""
    for name, fields in TABLE_FIELDS.items():
        rows = {"forest_nodes": FOREST_NODES, **tables}.get(name, [])
        pq.write_table(create_arrow_table(rows, fields), table_path(folder, name))
    return str(folder)


class Inbox:
    """Streaming file source that reads one file per micro-batch, so tests control batch boundaries."""

    def __init__(self, folder: Path, fields: Fields = MESSAGE_FIELDS) -> None:
        folder.mkdir()
        self.folder = folder
        self._fields = fields
        self._clock = count(int(time.time()))

    def add(self, *batches: Iterable[dict]) -> "Inbox":
        for rows in batches:
            mtime = next(self._clock)
            path = self.folder / f"{mtime}.parquet"
            pq.write_table(create_arrow_table(rows, self._fields), path)
            os.utime(path, (mtime, mtime))
        return self

    def stream(self, spark: SparkSession) -> DataFrame:
        return (
            spark.readStream.schema(to_ddl(self._fields))
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )


def build_tree_nodes(models: Mapping[str, list]) -> list[dict]:
    nodes, tree_ids = [], count(1)

    def add_subtree(tree: tuple | float, depth: int, **tree_keys: object) -> int:
        node_id = len(nodes) + 1
        node = {"node_id": node_id, "node_depth": depth, **tree_keys}
        nodes.append(node)
        if isinstance(tree, tuple):
            feature, threshold, threat_share = tree[:3]
            left_id, right_id = (
                add_subtree(child, depth + 1, **tree_keys) for child in tree[3:]
            )
        else:
            feature = "leaf"
            threshold = 0
            threat_share = tree
            left_id = node_id
            right_id = node_id
        node.update(
            feature=feature,
            threshold=float(threshold),
            threat_share=threat_share,
            left_id=left_id,
            right_id=right_id,
        )
        return node_id

    for name, trees in models.items():
        for tree in trees:
            add_subtree(tree, 0, model_name=name, tree_id=next(tree_ids))
    return nodes


FOREST_NODES = build_tree_nodes(TREES)

ADDRESSES = [
    *(f"198.51.100.{last_octet}" for last_octet in (0, 1, 2, 3, 4, 6, 7, 255)),
    "198.51.101.0",
    "0.0.0.0",
    "255.255.255.255",
    "198.51.100.256",
    "198.51.100.01",
    "198.51.100.1\n",
    " 192.0.2.77",
    "2001:db8::1",
    "None",
    "",
    None,
]
ROUTES = [
    "/",
    "/",
    "/login",
    "/login/",
    "/item/12",
    "/item/12/",
    "/7//8x/9?id=3",
    "12",
    "/item/١٢",
    "/item/5\n",
    "",
]
PATHS = [
    *ROUTES,
    None,
    "/q?x=' OR 1",
    "/q?x=%27+oR+1",
    "/q?x=%2527%2520--",
    "/q?x=UNION%2bSELECT",
    "/q?x=dRoP%20table%",
    "/É?%zz%7f%C3%A9",
    "/q?x=%252527%252520--",
    "/q?x=UNİON SELECT",
    '/"a"\\\t😀',
    "/long?" + "a" * 5000 + "DROP TABLE",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-30T10:00:00Z",
    "2025-03-30T24:00:00Z",
    "2025-03-30T00:00:60Z",
    "2025-03-30T00:10:00",
    "2025-03-30 00:10:00Z",
    "2025-03-30T00:10:00z",
    "2025-03-30T00:10:00Z\n",
    "2025-03-30T00:10:00.1234567Z",
    "2025-03-30T00:10:00+0100",
    "2025-03-30T00:10:00+24:00",
    "2025-03-30T06:55:00.5+05:45",
    "2025-03-29T21:29:59.999999-03:30",
    "2025-03-30T19:10:00+19:00",
    "1969-12-31T23:59:58.25Z",
    "2031-01-01T00:00:00Z",
]
EDGE_CASE_JSON = [
    None,
    "",
    " ",
    "null",
    "246",
    '"text"',
    "{}",
    "[]",
    "plain text",
    '[{"source_ip": "a"}]',
    "{'source_ip': 'a'}",
    '{"source_ip": "a", "latency_ms": 3',
    '{"source_ip": "a"} tail',
    '{"source_ip": "a"},null] tail',
    '{"source_ip": "a"},{"source_ip": "b"}',
    '{"source_ip": "a"}]',
]
MISTYPED_FIELDS = [
    {"response_status": "401"},
    {"latency_ms": 41.0},
    {"response_size": 3_000_000_000},
    {"attack_type": 3},
    {"Source_IP": "b"},
    {"trace": {"source_ip": "c", "hops": [1]}},
    {"tags": [1], "ok": True},
    {"latency_ms": [7], "user_agent": {"a": 1}, "source_ip": False},
]
RULES = [
    {
        "rule_id": 1,
        "priority": 20,
        "signature": "Flood",
        "http_method": "GET",
        "path_equals": "/",
    },
    {
        "rule_id": 2,
        "priority": 10,
        "signature": "Guess",
        "path_equals": "/login",
        "response_status": 401,
    },
    {"rule_id": 3, "priority": 10, "signature": "Tool", "agent_prefix": "sqlmap"},
    {
        "rule_id": 4,
        "priority": 5,
        "signature": "Normal",
        "path_contains": "/item/",
        "http_method": "POST",
    },
    {"rule_id": 5, "priority": 30, "signature": "Encoded", "path_contains": "%2"},
    {
        "rule_id": 6,
        "priority": 1,
        "signature": "Never",
        "path_contains": ".*",
        "agent_prefix": "_",
    },
    {"rule_id": 7, "priority": 30, "signature": "Quote", "path_contains": "' "},
    {"rule_id": 2**40, "priority": 99, "signature": "Any agent", "agent_prefix": ""},
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    logs = [
        {"log_id": log_id, "received_at": at(seconds), **event}
        for log_id, (seconds, event) in zip(
            rng.sample(range(-50, 5000), 1500), _generate_edge_case_events(rng)
        )
    ]
    beacon_times = accumulate(
        [100, 100, 110, 0, 90, 100, 89.999, 100, 100, 700], initial=5
    )
    logs += [
        make_log(6000 + n, seconds, url_path=f"/poll?n={n}")
        for n, seconds in enumerate(beacon_times)
    ]
    agents = ["probe", "probe/2", "probe/2 (x)"] * 11
    logs += [
        make_log(7000 + n, n, user_agent=agent, attack_type="SQLi")
        for n, agent in enumerate(agents)
    ]
    samples = [
        {
            "sample_id": sample_id,
            "response_size": rng.choice((100, 1000, 1001, 8000, 9000)),
            "latency_ms": rng.randrange(30, 130),
            "is_error": rng.randrange(2),
            "label": rng.randrange(2),
        }
        for sample_id in range(160)
    ]
    return {
        "http_logs": logs,
        "log_messages": _generate_edge_case_messages(rng),
        "alt_log_lines": _generate_edge_case_lines(rng),
        "store_writes": _generate_edge_case_writes(rng),
        "training_samples": samples,
        "signature_rules": RULES,
    }


def _generate_edge_case_events(rng: random.Random) -> Iterator[tuple[float, dict]]:
    while True:
        # Coarse-grained timestamps produce frequent ties and gaps of exactly 10, 30, 60 and 300 seconds.
        seconds = rng.choice(
            (rng.randrange(40) * 10, rng.randrange(60) * 30, rng.randrange(19) * 300)
        )
        seconds += rng.choice((0, 0, 0, 0, 0, -0.001))
        event_time = at(
            seconds - rng.choice((0, 0, 0.25, 10, 15, 20, 600, 601, -1))
        ).isoformat()
        event = make_event(
            seconds,
            HOT_ADDRESS if rng.random() < 1 / 3 else rng.choice(ADDRESSES),
            timestamp_text=(
                rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.15 else event_time
            ),
            destination_ip=rng.choice(("10.0.0.1", "10.0.0.1", "10.0.0.2", None)),
            http_method=rng.choice(("GET", "GET", "POST", "get", None)),
            url_path=rng.choice(PATHS),
            user_agent=rng.choice(
                ("Browser/1", "Browser/1", "sqlmap/0", "Sqlmap", 'Bot "é"\n', "", None)
            ),
            response_status=rng.choice((200, 200, 399, 400, 503, -1, None)),
            response_size=rng.choice(
                (500, 1000, 2000, 8000, 8001, 9000, 2**31 - 1, -(2**31), None)
            ),
            latency_ms=rng.choice((0, 40, 41, 100, 101, 200, 60_000, -1, None)),
            attack_type=rng.choice(
                (
                    "Normal",
                    "Normal",
                    "Normal",
                    "DDoS",
                    "SQLi",
                    "Brute Force",
                    "sqli",
                    None,
                )
            ),
        )
        if rng.random() < 0.3:
            event.update(
                http_method="POST",
                url_path="/login",
                response_status=rng.choice((401, 401, 401, 302)),
            )
        yield seconds, event
        if rng.random() < 0.1:
            yield max(0, seconds + rng.choice((0, -10))), event


def _serialize_with_corruption(rng: random.Random, record: dict) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_JSON)
    return as_json(
        {**record, **(rng.choice(MISTYPED_FIELDS) if rng.random() < 0.12 else {})}
    )


def _generate_edge_case_messages(rng: random.Random) -> list[dict]:
    offsets = rng.sample(
        [base + step for base in (-5, 2**20 - 150, 2**42 - 150) for step in range(300)],
        800,
    )
    messages = []
    for offset, (seconds, event) in zip(offsets, _generate_edge_case_events(rng)):
        text = _serialize_with_corruption(rng, event)
        payload = (
            b'{"source_ip": "\xff"}'
            if rng.random() < 0.02
            else text if text is None else text.encode()
        )
        position = {"partition_no": rng.choice((0, 0, 0, 1)), "offset_no": offset}
        messages += [
            {**position, "received_at": at(seconds), "payload": payload}
        ] * rng.choice((1, 1, 1, 1, 2))
    return messages


def _generate_edge_case_lines(rng: random.Random) -> list[dict]:
    lines = []
    for line_id, (_, event) in zip(range(200), _generate_edge_case_events(rng)):
        record = {
            "event_id": rng.choice(
                (f"event-{rng.randrange(150)}", f"event-{line_id}", None)
            ),
            **{
                name: event[name]
                for name in ("timestamp_text", "source_ip", "user_agent", "latency_ms")
            },
            "method": event["http_method"],
            "path": event["url_path"],
            "status_code": rng.choice((event["response_status"], "200")),
            "response_size_bytes": event["response_size"],
            "is_attack": rng.choice((0, 0, 1, 2, None)),
            "attack_type": rng.choice((0, 1, 2, 3, 4, -1, 1.0, "DDoS", None)),
        }
        lines.append(
            {"line_id": line_id, "line_text": _serialize_with_corruption(rng, record)}
        )
    return lines


def _generate_edge_case_writes(rng: random.Random) -> list[dict]:
    writes = [
        write(1001, 5400, "cut", store_value='{"source_ip": "cu'),
        write(1002, 5390, "lifted"),
        write(1003, 5390, "lifted", store_value=""),
        write(1004, 5100, "just expired"),
        write(1005, 5100.001, "about to expire"),
    ]
    for write_id, (seconds, event) in zip(
        rng.sample(range(1000), 700), _generate_edge_case_events(rng)
    ):
        score = rng.choice((0.5625, 0.75, 0.9995, 1, 0, 0.5, 1.5, -0.25, "0.9", None))
        prefix = rng.choice((*["threat:"] * 8, "Threat:", "threats:", "quota:"))
        address = event["source_ip"] if rng.random() < 0.9 else rng.choice(ADDRESSES)
        value = _serialize_with_corruption(
            rng, {**event, "is_error": 0, "is_threat": 1, "ml_score": score}
        )
        seconds = rng.choice((seconds, seconds, 5400 - rng.randrange(12) * 30))
        writes.append(
            write(
                write_id, seconds, "", store_key=f"{prefix}{address}", store_value=value
            )
        )
    return writes
