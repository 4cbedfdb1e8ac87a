"""The lenient log-line parser on hand-written lines, valid and corrupt.

Every line here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from logweave.functions.parse import classify_lines

VALID = 'h1.example - - [01/Jul/2031:00:00:01 -0400] "GET /a/b.html HTTP/1.0" 200 1234'


def _classify(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    return {r["line_id"]: r for r in classify_lines(df).collect()}


def test_valid_line_is_parsed(spark):
    row = _classify(spark, [VALID])[0]
    assert row["error"] is None
    assert row["host"] == "h1.example"
    assert row["ts"] == dt.datetime(2031, 7, 1, 4, 0, 1)
    assert (row["method"], row["resource"], row["status"], row["bytes"]) == ("GET", "/a/b.html", 200, 1234)
    assert row["offset"] == "-0400"


def test_non_numeric_fields_read_as_zero_and_carriage_return_is_dropped(spark):
    rows = _classify(
        spark,
        [
            'h2 - - [01/Jul/2031:00:00:01 +0000] "GET /x HTTP/1.0" 304 -',
            'h3 - - [01/Jul/2031:00:00:01 +0000] "GET /x HTTP/1.0" abc 12\r',
            'h4 - - [01/Jul/2031:00:00:01 +0000] "POST  HTTP/1.0" 200 99999999999',
        ],
    )
    assert rows[0]["error"] is None and rows[0]["bytes"] == 0 and rows[0]["status"] == 304
    assert rows[1]["error"] is None and rows[1]["status"] == 0 and rows[1]["bytes"] == 12
    assert rows[1]["line"].endswith("12")
    assert rows[2]["error"] is None and rows[2]["method"] == "POST" and rows[2]["resource"] == ""
    assert rows[2]["bytes"] == 99999999999


def test_corrupt_lines_get_the_first_failing_reason(spark):
    lines = {
        "nospace": "no_host",
        None: "no_host",
        "h1 - - 01/Jul/2031:00:00:01 -0400 \"GET /a HTTP/1.0\" 200 1": "no_timestamp",
        "h1 - - [01/Jul/2031:00:00:01 -0400] GET /a HTTP/1.0 200 1": "no_request",
        'h1 - - [01/Jul/2031:00:00:01 -0400] "GET" 200 1': "short_request",
        'h1 - - [01/Jul/2031:00:00:01 -0400] "GET /a HTTP/1.0" 200': "short_tail",
        'h1 - - [01/jul/2031:00:00:01 -0400] "GET /a HTTP/1.0" 200 1': "bad_timestamp",
        'h1 - - [31/Feb/2031:00:00:01 -0400] "GET /a HTTP/1.0" 200 1': "bad_timestamp",
    }
    keys = list(lines)
    rows = _classify(spark, keys)
    for i, line in enumerate(keys):
        assert rows[i]["error"] == lines[line], line
        assert rows[i]["host"] is None and rows[i]["ts"] is None


# Edge cases of the parse rules; every line is made up for the test.
T = "[01/Aug/1995:00:00:01 -0400]"
P = f"a.example - - {T}"
VALID_CASES = [
    # line, host, resource, status, bytes, legacy bytes
    (f'{P} "GET /x HTTP/1.0" 200 1839', "a.example", "/x", 200, 1839, 183),
    (f'{P} "GET /x HTTP/1.0" 404 -', "a.example", "/x", 404, 0, 0),
    (f'{P} "GET /x HTTP/1.0" 200 7', "a.example", "/x", 200, 7, 0),
    (f'{P} "GET /x" 200 10', "a.example", "/x", 200, 10, 1),
    (f'{P} "GET /x HTTP/1.0" abc 10', "a.example", "/x", 0, 10, 1),
    (f'{P} "GET /x HTTP/1.0" 999 10', "a.example", "/x", 999, 10, 1),
    (f'{P} "GET /x y HTTP/1.0" 200 10', "a.example", "/x", 200, 10, 1),
    (f'{P} "GET  /x" 200 10', "a.example", "", 200, 10, 1),
    (f'{P} "GET /x"y HTTP/1.0" 500 10', "a.example", "/x", 0, 0, 0),
    (f'{P} "GET /x HTTP/1.0"', "a.example", "/x", 0, 0, 0),
    (f' {P} "GET /x" 200 10', "", "/x", 200, 10, 1),
    (f'{P} "GET /x" 200 10 "-" "agent"', "a.example", "/x", 200, 0, 0),
    (f'{P} "GET /x" 200 99999999999', "a.example", "/x", 200, 99999999999, 0),
    (f'503 - - {T} "GET /x"', "503", "/x", 0, 0, 0),
]
CORRUPT_CASES = [
    ("", "no_host"),
    ("garbage", "no_host"),
    ('a.example - - "GET /x" 200 10', "no_timestamp"),
    (f'a.example ] - {T} "GET /x" 200 10', "no_timestamp"),
    (f"{P} GET /x 200 10", "no_request"),
    (f'{P} "GET /x 200 10', "no_request"),
    (f'{P} "GET" 400 10', "short_request"),
    (f'{P} "GET " 400 10', "short_request"),
    (f'{P} "GET /x" 200', "short_tail"),
    (f'{P} "GET /x" 200 ', "short_tail"),
    ('a.example - - [01/aug/1995:00:00:01 -0400] "GET /x" 200 10', "bad_timestamp"),
    ('a.example - - [not, a date] "GET /x" 200 10', "bad_timestamp"),
    ('a.example - - [31/Apr/1995:00:00:01 -0400] "GET /x" 200 10', "bad_timestamp"),
    ('a.example - - [01/Aug/1995:24:00:00 -0400] "GET /x" 200 10', "bad_timestamp"),
    ('01/Aug/1995:00:00:01 -0400] "GET /x" 200 10', "no_timestamp"),
]


def test_valid_edge_cases(spark):
    rows = _classify(spark, [case[0] for case in VALID_CASES])
    for i, (line, host, resource, status, size, legacy) in enumerate(VALID_CASES):
        r = rows[i]
        assert r["error"] is None, line
        assert r["ts"] == dt.datetime(1995, 8, 1, 4, 0, 1), line
        assert r["method"] == "GET", line
        assert (r["host"], r["resource"], r["status"], r["bytes"], r["legacy_bytes"]) == (
            host, resource, status, size, legacy
        ), line


def test_corrupt_edge_cases(spark):
    rows = _classify(spark, [case[0] for case in CORRUPT_CASES])
    for i, (line, error) in enumerate(CORRUPT_CASES):
        assert rows[i]["error"] == error, line
