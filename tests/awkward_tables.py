"""Small test tables covering edge cases. All data is synthetic, including the corrupted text."""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from logweir.operators.metrics import panels
from logweir.sources.tables import SCHEMAS, table_path
from tests.made_up import (
    SAMPLE_LOG_LINE,
    generate_high_contention_workload,
    log,
    make_messages,
    make_run_lines,
    make_metric_samples,
    make_uuid,
)
from tests.support import create_arrow_table, timestamp_at

# Each case is (substring of a valid log line, replacement, expected rejection reason or None).
LINE_CASES = [
    ("/api/contacts?page=2", "/a", None),
    ("/api/contacts?page=2", "/a?", None),
    ("/api/contacts?page=2", "/a?b?c", None),
    ("/api/contacts?page=2", "?only", None),
    ("/api/contacts?page=2", '/"]$1\\x', None),
    ("/api/contacts", "/" + "a" * 254, None),
    ("page=2", "q=" + "x" * 100_000, None),
    ("192.0.2.7", "2001:db8::1", None),
    ('"-"', '""', None),
    ('"agent/1"', '" spaced ] ü😀 " and more', None),
    ("HTTP/1.1", "HTTP 1 ] x", None),
    ("+0000", "+0700", None),
    ("+0000", "-0330", None),
    ("18/Jun/2025:19", "9/Mar/2025:02", None),
    ("18/Jun/2025", "29/Feb/2024", None),
    ("0.125", ".5", None),
    ("0.125", "2.", None),
    (" 512 ", " 2147483647 ", None),
    (" 512 ", " 000000000000512 ", None),
    ("0.125", "-", "format"),
    ("0.125", "0.1, 0.2", "format"),
    ("- - [", "- alice [", "format"),
    ("GET", "get", "format"),
    ("agent/1", "", "format"),
    ("192", " 192", "format"),
    ("time:0.125 s ", "", "format"),
    (" 200 ", " ２００ ", "format"),
    (SAMPLE_LOG_LINE, "", "format"),
    (SAMPLE_LOG_LINE, SAMPLE_LOG_LINE[:70], "format"),
    ("18/Jun", "31/Feb", "time"),
    ("18/Jun", "18/Foo", "time"),
    (":19:", ":24:", "time"),
    (" +0000", "", "time"),
    ("+0000", "+0000\n", "time"),
    ("0.125", "1.2.3", "number"),
    ("0.125", ".", "number"),
    (" 512 ", " 2147483648 ", "number"),
    (" 512 ", f" {'9' * 40} ", "number"),
    ("/api/contacts", "/" + "a" * 255, "length"),
    ("agent/1", "é" * 128, "length"),
    ("GET", "ELEVENCHARS", "length"),
    ("192.0.2.7", "h" * 51, "length"),
]

_URLS = [
    "/api/users",
    "/api/users/_login",
    "/api/users/_current",
    "/api/contacts",
    "/api/contacts/",
    "/API/contacts",
    "/api/contacts//addresses",
    f"/api/contacts/{make_uuid(3)}",
    f"/api/contacts/{make_uuid(4)}/addresses",
    f"/api/contacts/{make_uuid(4)}/addresses\n",
    f"/api/contacts/{make_uuid(5)}/addresses/7",
    f"/api/contacts/{make_uuid(5)}/addresses/7/",
    "/health",
    "/healthz",
    "/Health",
    "",
]
_QUERY_STRINGS = [
    None,
    "",
    "-",
    "name=a+b%20c&email=%40&phone=%2B1",
    "name=%ZZ&name=second&name=third",
    "name=a;b&n%61me=%C3%BC",
    "name&name=later&page&size=",
    "name=%FF%C3&email=%E2%82&phone=%2525",
    "name=ü%F0%9F%98%80=x&Name=other",
    "page=-3&size=%2B07",
    "page=0&size=+7",
    f"page={'9' * 18}&size={'9' * 19}",
    "page=1.5&size=5%0A&xname=1&&",
    "pad=" + "%41" * 30_000 + "&name=" + "%42" * 30_000,
]


def _build_stored_logs(rng: random.Random) -> list[dict]:
    choice = rng.choice
    rows = [
        log(
            rng.randrange(-7200, 21_600) + choice([0, 0, 0.75]),
            delay=choice([0, 1, 1, 2, 0.5, -0.5, -1.5, 59, -9000, 90_000]),
            ip=choice(
                ["192.0.2.7"] * 4
                + [
                    "192.0.2.70",
                    "::1",
                    "Host",
                    "host",
                    "",
                    "é",
                    "😀",
                    "\uffff",
                    *"abcd",
                ]
            ),
            http_method=choice(["GET", "GET", "POST", "PUT", "PATCH", "DELETE", "get"]),
            url=choice(_URLS),
            response_time=choice(
                [0.0, 0.04, 0.999, 1.0, 4.999, 5.0, 10.0, 10.001, -0.25]
            ),
            response_code=choice([200, 399, 400, 499, 500, 599, 600]),
            response_byte=choice([0, 512, 2**31 - 1]),
            user_agent=choice(["agent/1", "", None]),
        )
        for _ in range(400)
    ]
    search_rows = [log(60, param=param) for param in _QUERY_STRINGS]
    session_gap_rows = [
        log(seconds, ip="idler") for seconds in (0, 1800, 3600, 5401, 5401, 7201.5)
    ]
    boundary_rows = [log(seconds) for seconds in (-5400, -5400.5, 5399.999999, 5400)]
    replayed_rows = [
        log(30, delay, user_agent=agent)
        for delay in (1, 1, 500)
        for agent in (None, "")
    ]
    return [
        *rows,
        *rows[:20],
        *search_rows,
        *session_gap_rows,
        *boundary_rows,
        *replayed_rows,
        *[log(86_400 + 5)] * 30,
    ]


def _build_request_records() -> list[tuple]:
    base_request = {
        "remote_ip": "192.0.2.7",
        "http_method": "GET",
        "url_path": "/api/contacts",
        "response_status": 200,
    }
    timestamps = [
        "2025-03-09T00:00:30.5Z",
        "2025-03-09 01:30:00+07:00",
        "2025-03-09T02:30:00.123456789012-03:30",
        "2025-03-09T00:01",
        "2025-03-09T00:01+01:00",
        "2025-Z03-09Z",
        "2025-02-30T00:00:00",
        "2025-03-09T00:00:60",
        "2025-03-09T00:00:07 and more",
        " 2025-03-09",
        "2025-03-09\n",
        "2025-3-9",
        "2025",
        "1741478400",
        1741478400,
        1741478400.25,
        None,
    ]
    records = [
        *[{**base_request, "ts": ts} for ts in timestamps],
        {**base_request, "ts": timestamps[0]},
        {**base_request, "ts": timestamps[0], "url_path": "/healthz"},
        {**base_request, "ts": timestamps[0], "remote_ip": 7},
        {**base_request, "ts": timestamps[0], "response_status": "200"},
        {
            "msg": {"b": [1, None], "a": 'ü"'},
            "level": True,
            "host": 1.5,
            "latency_us": 7,
            "response_size": "-",
        },
        {
            "response_status": 2**31,
            "encoded_status": -(2**31),
            "encoded_device": 1.0,
            "latency_us": "NaN",
        },
        {
            "TS": "upper",
            "nested": {"ts": "inner"},
            "response_size": [1],
            "country": "\U0001f600\n",
        },
        {},
    ]
    malformed = [None, "", "null", "[]", '[{"ts":"x"}]', '"text"', "7"]
    malformed += ['{"ts":"2025', "{'ts':'x'}", "{} x", "{},{}", "{}]"]
    return list(
        enumerate([*map(json.dumps, records), ' {"msg": "padded"} ', *malformed])
    )


def _build_metric_samples(rng: random.Random) -> list[dict]:
    def generate_points() -> list[tuple]:
        seconds = rng.randrange(-420, -240)
        value = rng.choice([0, 1, 5000])
        points = []
        while seconds < 900:
            value = rng.choice([value + rng.randrange(40)] * 6 + [value, 3, 79, 80, -5])
            points.append(
                (
                    seconds,
                    rng.choice([value] * 12 + [None, math.nan, math.inf, -math.inf]),
                )
            )
            seconds += rng.choice([0, 0.25, 2, 2, 5, 10, 15, 15, 30, 60, 300])
        return points

    label_sets = [
        {},
        {"user": "root", "name": "grafana", "job_id": "j1"},
        {"user": "admin2", "name": "flink-app", "job_id": "j1", "topic": "logs"},
        {"user": "Admin", "name": "Grafana", "job_id": "j2", "topic": ""},
        {"name": "flink-jobmanager", "a1": "x,y=z", "a": "é", "user": None},
    ]
    metrics = [
        panels.LOADED_ROWS,
        panels.SCANNED_ROWS,
        *[panels.QUERY_LATENCY + suffix for suffix in ("", "_sum", "_count")],
        panels.BROKER_MESSAGES,
        panels.OPERATOR_RECORDS,
        panels.OPERATOR_RECORD_RATE,
        panels.CONTAINER_CPU,
        panels.CONTAINER_MEMORY,
    ]
    rows = [
        row
        for metric in metrics
        for labels in label_sets
        for row in make_metric_samples(metric, generate_points(), **labels)
    ]
    rows += [
        row
        for metric in metrics
        for row in make_metric_samples(
            metric, [(10, 7), (20, 7), (300, 7)], name="zookeeper"
        )
    ]
    rows += make_metric_samples(
        "up",
        [(seconds, 1) for seconds in (-40, -10, 20.5, 20.5, 90_000)],
        job="node",
        instance="",
    )
    return [
        {**row, "labels": rng.sample(row["labels"], len(row["labels"]))} for row in rows
    ]


def _build_scrape_pages() -> list[tuple]:
    prometheus_lines = [
        "# HELP up A comment",
        "up 1",
        "up{} 2. 1741478400123",
        'ns:rule{b="2",  a="1",} -.5e+3 -1000',
        r'paths{dir="C:\\new\\",say="\"a,b\"} 1",two="x\ny",empty=""} NaN',
        'own{job="inner",instance=""} +Inf',
        "low -Inf",
        "wide{" + ",".join(f'l{n}="{"x" * 50}"' for n in range(3000)) + "} 1",
        'twice{a="1",a="2"} 1',
        'tight{a="1"b="2"} 1',
        "comma{,} 1",
        'cut{a="1',
        "9lives 1",
        "word one",
        "bare Inf",
        "padded  1",
        "return 1\r",
        "<html>502</html>",
    ]
    kafka_lines = [
        "kafka.server<type=BrokerTopicMetrics, name=MessagesInPerSec, topic=Logs$1><>Count: 12",
        "kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec><>Count: 1.5E3",
        "kafka.server<type=ReplicaManager, name=LeaderCount><>Value: 2.",
        "kafka.server<type=Other-Kind, name=A, name=B><>Value: -.5",
        "kafka.producer<type=producer-metrics, client-id=a: 1><>record-send-rate: 3",
        "kafka.log<type=LogSize, name=Size, topic=t, partition=0><>Value: 4",
        "java.lang<type=Memory><HeapMemoryUsage>used: 5",
        "kafkaXserver<type=ReplicaManager, name=LeaderCount><>Value: 6",
        "kafka.server<type=ReplicaManager, name=LeaderCount><>Value: NaN",
    ]
    flume_lines = [
        "org.apache.flume.sink<type=K, name=s-1><>Drain-Count: 7",
        "java.lang<type=Memory><Other>used: 1",
    ]
    pages = [
        (1, "node", "text", prometheus_lines),
        (1, "node", "text", prometheus_lines),
        (2, "", "text", ["up 1", "up 1"]),
        (3, "kafka", "beans", kafka_lines * 2 + flume_lines),
        (4, "flume", "beans", kafka_lines + flume_lines),
        (4, "flume", "beans", kafka_lines + flume_lines),
        (30, "kafka", "beans", kafka_lines),
        (40, "flume", "beans", [line.replace(": 7", ": 3") for line in flume_lines]),
        (
            60,
            "flume",
            "beans",
            [*flume_lines, *(line.replace(": 7", ": 1e999") for line in flume_lines)],
        ),
    ]
    rows = [
        (n, job, "host:1", timestamp_at(n), fmt, "".join(f"{line}\n" for line in lines))
        for n, job, fmt, lines in pages
    ]
    return [
        *rows,
        (5, "node", "host:1", timestamp_at(5), "text", None),
        (6, "kafka", "host:1", timestamp_at(6), "beans", ""),
    ]


_RUNS = [
    "baseline_a_b_20250301_120000",
    "candidate_a_b_20250301_120000",
    "baseline_Z_20250301_120000",
    "candidate_z_20240301_120000",
    "baseline__20260301_120000",
    "Baseline_x_20270301_120000",
    "007",
    " odd/näme=[*] ",
    "長" * 300,
    "",
]


def _build_container_stats(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    names = [
        "Flink-Kafka-bridge",
        "nginx-flume",
        "filebeat",
        "doris-redis",
        "ClickHouse",
        "zookeeper",
        "",
        None,
    ]
    percents = [
        "130.41%",
        "0.00%",
        "7",
        "5%%",
        ".5%",
        "--",
        " 5%",
        "NaN%",
        "1d",
        "",
        None,
    ]
    memory_values = [
        "1.5GiB / 8GiB",
        "512B / 1GiB",
        "3KiB",
        "2TiB / 4TiB",
        "1.5gib / 8GiB",
        "1 MiB",
        "-- / --",
        None,
    ]
    io_values = [
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\",
        "#1",
        "😀",
        "",
        None,
    ]
    io_values += ["1.174MB / 704.3kB", "2GB / 0B", "999kB", "5MiB / 1 kB", "--"] * 2
    rows = [
        (
            run,
            100 + 7 * n,
            name,
            *map(
                choice,
                (percents, memory_values, percents, io_values, io_values, [3, None]),
            ),
        )
        for run in _RUNS
        for name in names
        for n in range(8)
    ]
    return [
        *rows,
        *rows[:9],
        *[(_RUNS[0], 100 + 3 * n, "steady", "0.1%") for n in range(9)],
    ]


def _build_load_results(rng: random.Random) -> list[tuple]:
    statuses = ["200", "000", "", None]
    return [
        *[
            (_RUNS[0], 95 + int(n**0.5), n, rng.choice(statuses), 5)
            for n in range(3005)
            if n != 1999
        ],
        *[(_RUNS[6], 100, n, "000", None) for n in (-1, 0, 999)],
    ]


def _build_run_lines() -> list[tuple]:
    files = {
        "kafka/topic_metrics.csv": [
            "timestamp,topic,a,b,c,d,e,f",
            "10, t ,0,none,1,,+5,1.0",
            "10,t,0,1,1,2,1,2,5,0",
            *[
                f"{time},t,1,1,1,1,{offset},0"
                for time, offset in [(0, 5), (0, 7), (10, ""), (4000, 90), (8000, 3)]
            ],
            "",
        ],
        "kafka/consumer_metrics.csv": [
            *["10,t,t,g,1,6,5"] * 2,
            "10,t,t,g,-,6,-",
            "10,t,T,g,1,6,5",
            "20,t,t,g,-,6,-",
            "20,,,,1,6,-2",
            "4000,,,,-3,6,0",
            *[
                f"{time},t,t,g,{offset},6,0"
                for time, offset in [
                    (30, 5),
                    (40, 2**62),
                    (40, 2**62),
                    (50, 9),
                    (50, 1),
                ]
            ],
            "x,t,t,g,1,6,5",
        ],
        "database/query_metrics.csv": [
            "timestamp,query_count,qps,a,b,c,d",
            "10,1,2.5,200,300,.5,0",
            "10,1.5,,x,,,",
            "20,1,1,1,1,1,1,150",
            *["0,1,1,1.5,1,1,1,0"] * 2,
            *["20,1,1,1,1,1,1,100"] * 2,
            "200,1,1,1,1,1,1,50",
            "210,1,1,1,1,1,1,70",
            "210,1,1,1,1,1,1,",
            "9000,1,1,1,1,1,1,9007199254740993",
            "9001,1,1,1,1,1,1,9007199254740994",
            " 30,1,1,1,1,1,1,1",
        ],
        "grafana/dashboard_metrics.csv": [
            "10,a,100,0,0",
            "11,a,0.5,0,0",
            "12,A,,0,0",
            "13,,900,0,0",
            "14,a",
        ],
        "e2e_latency/latency.csv": [
            "1,p,100,130,120,,",
            "2,p,100,100,150,400,300",
            *["3,p,0,7,9,11,11"] * 3,
        ],
        "flink/jobs_100.json": [
            '{"jobs":[{"jid":"a","name":"\\u00fc","state":null,"start-time":5,"duration":1.0},{},7,null,[]]}',
            '{"jobs":[{"jid":7,"start-time":"5","duration":99999999999999999999}]}',
        ],
        "flink/jobs_101.json": [
            '{"jobs":[{"jid":"cut"}',
            '{"jobs":{"jid":"a"}}',
            '[{"jobs":[{}]}]',
            '{"jobs":[{}]} x',
        ],
        "flink/jobs_x.json": ['{"jobs":[{}]}'],
        "grafana/dashboards_100.json": [
            '[{"type":"dash-db","uid":"a"},{"type":"dash-db","uid":"a"},3,{"uid":"b"}]'
        ],
        "grafana/dashboards_0200.json": [
            '[{"type":"dash-db","uid":"a"},{"type":"dash-db","uid":7}]'
        ],
        "grafana/dashboards_300.json": [
            '{"type":"dash-db","uid":"c"}',
            '[{"type":"dash-db","uid":"d"},{"ty',
        ],
        "redis/info_100.txt": [
            "# A\r",
            "keyspace_hits",
            "keyspace_hits:10\r",
            "keyspace_hits:1",
            "keyspace_misses:5",
        ],
        "redis/info_110.txt": [
            "keyspace_hits:x",
            "keyspace_hits:11",
            "keyspace_misses:5",
            "db0:keys=1,a=::1\r",
        ],
        "redis/info_7300.txt": [
            "keyspace_hits:40",
            "keyspace_misses:15",
            "used_cpu_sys:1.5",
            "used_memory:1.5",
        ],
        "redis/info_7310.txt": ["keyspace_hits:40", "keyspace_misses:15", "db0:"],
        "redis/info_7320.txt": ["keyspace_hits:90", "keyspace_misses:10"],
        "redis/info_7330.txt": ["Could not connect"],
        **{
            f"redis/info_{time}.txt": [f"evicted_keys:{n}"]
            for time, n in [(1, 5), (2, "x"), (4000, 9), (4001, 2)]
        },
        "database/clickhouse_metrics_100.txt": [
            "Query\t3\tabout",
            "Query\t4",
            "WrittenRows\t9",
            "MemoryTracking",
        ],
        "database/clickhouse_events_100.txt": [
            "Query\t8",
            "WrittenRows\t1.5",
            "ReadCompressedBytes\t-2\ta\tb",
        ],
        "database/clickhouse_events_110.txt": ["Code: 210"],
    }
    rows = [
        row
        for run in _RUNS[:3]
        for path, lines in files.items()
        for row in make_run_lines(run, path, lines)
    ]
    return [*rows, (_RUNS[1], "database/query_metrics.csv", 99, "10,1,1,100,1,1,0")]


def build_edge_case_rows() -> dict[str, list]:
    """Return the edge-case rows for every table, keyed by table name."""
    rng = random.Random(5)
    lines = [
        SAMPLE_LOG_LINE,
        SAMPLE_LOG_LINE,
        None,
        *[SAMPLE_LOG_LINE.replace(old, new) for old, new, _ in LINE_CASES],
    ]
    return {
        "stored_logs": _build_stored_logs(rng),
        "access_lines": make_messages(lines),
        "request_records": _build_request_records(),
        "metric_samples": _build_metric_samples(rng),
        "scrape_pages": _build_scrape_pages(),
        "container_stats": _build_container_stats(rng),
        "load_results": _build_load_results(rng),
        "run_lines": _build_run_lines(),
        **generate_high_contention_workload(seed=1),
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), name),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
