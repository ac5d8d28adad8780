"""ISO 8601 timestamp normalization against worked cases and the standard library.

The timestamp strings are made up for the tests, some invalid on purpose.
"""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from logfold.functions.timestamps import normalize_timestamp

CASES = [
    ("2024-03-01T23:30:00Z", "2024-03-01 23:30:00"),
    ("2024-03-01T23:30:00-05:00", "2024-03-01 23:30:00"),
    ("2024-03-01 23:30", "2024-03-01 23:30:00"),
    ("20240301T233000", "2024-03-01 23:30:00"),
    ("2024-03-01T23:30:59.999999+0530", "2024-03-01 23:30:59"),
    ("2024-03-01T01:02:03,5", "2024-03-01 01:02:03"),
    ("2024-03-01_01:02:03", "2024-03-01 01:02:03"),
    ("2024-03-01", "2024-03-01 00:00:00"),
    ("2024-W09-5", "2024-03-01 00:00:00"),
    ("2024W095", "2024-03-01 00:00:00"),
    ("2024-W09", "2024-02-26 00:00:00"),
    ("2020-W53-1", "2020-12-28 00:00:00"),
    ("2025-W36-1T10:15:00+02:00", "2025-09-01 10:15:00"),
    ("2024-03-01T10.5", "2024-03-01 10:00:00"),
    ("2024-03-01T10:00:00+23:59", "2024-03-01 10:00:00"),
    ("2024-03-01T10:00:00+05:30:15", "2024-03-01 10:00:00"),
    ("2024-03-01T10:00:00+053000", "2024-03-01 10:00:00"),
    ("2024-03-01T10:00:00+05:30:00.5", "2024-03-01 10:00:00"),
    ("2024-03-01T10:00:00-05.5", "2024-03-01 10:00:00"), ("2024-03-01T10:00+0530,25", "2024-03-01 10:00:00"),
    ("2024-03-01T10:00+235959.999", "2024-03-01 10:00:00"), ("2024-03-01T10:00+235960", None),
    ("2024-03-01T10:00+0530:00", None), ("2024-03-01T10:00+05.", None), ("2024-03-01T10:00+053", None),
    ("2024-02-29", "2024-02-29 00:00:00"),
    ("2024", None), ("2024-3-1", None), (" 2024-03-01", None), ("", None),
    ("2024-03-01T01:02:03 UTC", None), ("2024-02-30T00:00:00", None),
    ("2024-03-01T24:00:00", None), ("2024-03-01T23:59:60", None), ("2024-03-01T23:60", None),
    ("2021-W53-1", None), ("2024-W00", None), ("2024-W10-8", None), ("2024-0301", None),
    ("0000-01-01", None), ("2024-03-01T10:00:00+24:00", None), ("2023-02-29", None),
    ("09/14/2025 10:00", None), ("2025-9-1T10:00:00", None), ("2025-09-31T10:00:00", None),
    ("2024-03-01T10:3015", None), ("2024-03-01T10:00:00ZZ", None), (None, None),
]


def _run(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(normalize_timestamp(F.col("t")).alias("ts")).collect()
    return [None if r.ts is None else r.ts.strftime("%Y-%m-%d %H:%M:%S") for r in rows]


def test_worked_cases(spark):
    got = _run(spark, [c for c, _ in CASES])
    assert got == [e for _, e in CASES]


def _stdlib_reading(text):
    """The standard library's reading of a string from the accepted grammar."""
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).strftime("%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


digits2 = st.integers(0, 99).map(lambda n: f"{n:02d}")
dates = st.one_of(
    st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
    st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}{t[1]:02d}{t[2]:02d}"),
    st.tuples(st.integers(1900, 2100), st.integers(0, 54), st.integers(0, 8)).map(
        lambda t: f"{t[0]:04d}-W{t[1]:02d}-{t[2]}"),
    st.tuples(st.integers(1900, 2100), st.integers(0, 54)).map(lambda t: f"{t[0]:04d}W{t[1]:02d}"),
)
times = st.one_of(
    st.just(""),
    st.tuples(st.sampled_from("T _"), digits2).map(lambda t: t[0] + t[1]),
    st.tuples(st.sampled_from("T "), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
              st.sampled_from(["", ".5", ",123456", ".1234567"])).map(
        lambda t: f"{t[0]}{t[1]:02d}:{t[2]:02d}:{t[3]:02d}{t[4]}"),
    st.tuples(st.integers(0, 25), st.integers(0, 61)).map(lambda t: f"T{t[0]:02d}{t[1]:02d}"),
)
offsets = st.one_of(
    st.just(""), st.just("Z"),
    st.tuples(st.sampled_from("+-"), st.integers(0, 25), st.integers(0, 59)).map(
        lambda t: f"{t[0]}{t[1]:02d}:{t[2]:02d}"),
    st.tuples(st.sampled_from("+-"), st.integers(0, 25)).map(lambda t: f"{t[0]}{t[1]:02d}"),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(dates, times, offsets), min_size=20, max_size=40))
def test_agrees_with_standard_library_on_the_grammar(spark, parts):
    texts = [d + t + (o if t else "") for d, t, o in parts]
    assert _run(spark, texts) == [_stdlib_reading(t) for t in texts]
