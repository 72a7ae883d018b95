"""Tests for log line parsing, rejection reasons and formatting rows back into lines."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import strategies
from logweir.functions.times import normalize_iso_time
from logweir.operators.logs.records import flatten_records
from logweir.operators.logs.sql import sql_over_logs
from logweir.sources.log_files import stream_log_files
from tests.made_up import SAMPLE_LOG_LINE, log, make_messages
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    collect_sorted_tuples,
)

_CHARACTER = strategies.characters(
    min_codepoint=33, exclude_characters='"?', codec="utf-8"
)
_WORD = strategies.text(_CHARACTER, min_size=1, max_size=12)
_REQUEST = strategies.builds(
    log,
    seconds=strategies.integers(-(10**9), 10**9),
    ip=_WORD,
    url=_WORD,
    param=_WORD | strategies.just(""),
    user_agent=_WORD.map(" {0} {0}".format),
    response_time=strategies.integers(0, 10**7).map(lambda millis: millis / 1000),
    response_byte=strategies.integers(0, 2**31 - 1),
)


def test_parse_log_returns_field_map_or_empty_map_for_invalid_lines(spark):
    lines_df = create_df(
        spark,
        make_messages(
            [SAMPLE_LOG_LINE, "junk", None, SAMPLE_LOG_LINE.replace("18/Jun", "31/Jun")]
        ),
        "access_lines",
    )
    valid_row, *invalid_rows = sql_over_logs(
        lines_df, "SELECT parse_log(line) FROM raw_logs ORDER BY topic_offset"
    ).collect()
    assert (valid_row[0]["time"], valid_row[0]["userAgent"], len(valid_row[0])) == (
        "2025-06-18 19:16:30",
        "agent/1",
        10,
    )
    assert [row[0] for row in invalid_rows] == [{}, {}, {}]


def test_sql_over_logs_supports_streaming_input(spark, tmp_path):
    (tmp_path / "web.log.1").write_text(f"{SAMPLE_LOG_LINE}\njunk\n{SAMPLE_LOG_LINE}\n")
    statement = "SELECT parse_log(line)['method'] AS method FROM raw_logs"
    stream_df = sql_over_logs(stream_log_files(spark, str(tmp_path)), statement)
    stream_df.writeStream.format("memory").queryName("methods").trigger(
        availableNow=True
    ).start().awaitTermination()
    assert_rows_equal(spark.table("methods"), [("GET",), ("GET",), (None,)])


def test_normalize_iso_time_preserves_wall_clock_time(spark):
    cases = {
        "2025-03-09T02:30:07.999+07:00": timestamp_at(9007),
        "2025-03-09 00:01Z": timestamp_at(60),
        "2025-03-09": timestamp_at(0),
        "2025-03-09T24:00": None,
        "2025-03-09T00:00.5": None,
        "2025-03-09+01:00": None,
        "0000-01-01": None,
    }
    input_df = create_df(spark, [(text,) for text in cases], "text STRING")
    assert_rows_equal(
        input_df.select("text", normalize_iso_time("text").alias("time")), cases.items()
    )


def test_duplicate_json_key_uses_last_value(spark):
    flattened_df = flatten_records(
        create_df(spark, [(1, '{"msg":"a","msg":"b"}')], "request_records")
    )
    assert collect_sorted_tuples(
        flattened_df.select("msg", "level", "response_size", "latency_us")
    ) == [("b", "", 0, 0.0)]
