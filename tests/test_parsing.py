import csv
import os

import pytest

from scorewright.operators.ingest import parse_error_count, parse_events, parse_rejects, with_parsed

# Made-up event lines covering the field-splitting and integer rules.
CASES = [
    ("u,t,18,1447686663000", ("u", "t", 18, 1447686663000)),
    ("u,t,18,1447686663000,x,y", ("u", "t", 18, 1447686663000)),
    ("u,t,-3,1000", ("u", "t", -3, 1000)),
    ("u,t,+3,-1000", ("u", "t", 3, -1000)),
    ("u,t,007,1000", ("u", "t", 7, 1000)),
    ('u,t,"4",1000', ("u", "t", 4, 1000)),
    (" u , t , 7 , 1000 ", (" u ", " t ", 7, 1000)),
    ('"a,b",t,4,1000', ("a,b", "t", 4, 1000)),
    ('"a""b",t,4,1000', ('a"b', "t", 4, 1000)),
    (",,4,1000", ("", "", 4, 1000)),
    ('"a"b,t,4,1000', ("ab", "t", 4, 1000)),
    ('"a"b\u2028c,t,4,1000', ("ab\u2028c", "t", 4, 1000)),
    ('"a"b\u0085c,t,4,1000', ("ab\u0085c", "t", 4, 1000)),
    ('"a"b\rc,t,4,1000', ("ab\rc", "t", 4, 1000)),
    ('x"y,t,4,1000', ('x"y', "t", 4, 1000)),
    ("u,t,1_000,1000", ("u", "t", 1000, 1000)),
    ("u,t,٣,1000", ("u", "t", 3, 1000)),
    ("u,t,-9223372036854775808,0", ("u", "t", -9223372036854775808, 0)),
    ("﻿u,t,1,2", ("﻿u", "t", 1, 2)),
    ("", None),
    ("u,t,18", None),
    ("u,t,,1000", None),
    ("u,t,1.5,1000", None),
    ("u,t,5,1e3", None),
    ("u,t,NaN,1000", None),
    ("u\tt\t5\t1000", None),
    ("u;t;5;1000", None),
    ("user,team,score,ts,rt", None),
    ('"u,t,4,1000', None),
    ('u,t,4,1000,"open', None),
    ("u,t,1__0,1000", None),
    ("u,t,_1,1000", None),
    ("u,t,9223372036854775808,1000", None),
    ("u,t,4,9223372036854775807", None),
    ("u,t,4,253402300800000", None),
]


def test_parser_cases(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "id BIGINT, line STRING")
    rows = {r.id: r for r in with_parsed(df, "line", ["id"]).collect()}
    for i, (line, expected) in enumerate(CASES):
        r = rows[i]
        if expected is None:
            assert r.valid is False, line
            assert r.user is None and r.score is None
        else:
            assert r.valid, line
            millis = round(r.event_time.timestamp() * 1000) if abs(expected[3]) > 0 else 0
            assert (r.user, r.team, r.score) == expected[:3], line
            assert millis == expected[3], line


def test_rejects_and_events_partition_the_input(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "id BIGINT, line STRING")
    good = {r.id for r in parse_events(df, "line", ["id"]).collect()}
    bad = {r.id for r in parse_rejects(df, "line", ["id"]).collect()}
    assert good.isdisjoint(bad)
    assert good | bad == set(range(len(CASES)))
    assert parse_error_count(df, "line").first().parse_errors == len(bad)


def _python_csv_parse(line):
    """Python's csv reader and int(), plus the 64-bit and year 1 to 9999 limits."""
    try:
        row = next(csv.reader([line]))
        score, millis = int(row[2]), int(row[3])
        user, team = row[0], row[1]
    except Exception:
        return None
    if not -(2**63) <= score < 2**63 or not -62135596800000 <= millis <= 253402300799999:
        return None
    return user, team, score, millis


@pytest.mark.parametrize("table,column", [("score_lines", "line"), ("score_messages", "data")])
def test_parser_matches_brute_force_on_odd_rows(spark, data_dir, table, column):
    folder = os.path.join(data_dir, "odd")
    if not os.path.exists(folder):
        folder = os.path.join(data_dir, "sf0.001")
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select(column)
    parsed = with_parsed(df, column, [column]).collect()
    assert len(parsed) == df.count()
    for r in parsed:
        expected = _python_csv_parse(r[column])
        if expected is None:
            assert not r.valid, r[column]
        else:
            assert r.valid, r[column]
            us = int(r.event_time.timestamp() * 1_000_000) if r.event_time.year > 1 else None
            assert (r.user, r.team, r.score) == expected[:3]
            if us is not None:
                assert round(us / 1000) == expected[3]
