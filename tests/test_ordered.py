"""Per-key ordered lookups against brute force, with one key spread over many partitions."""

import random

from docketflow.operators.ordered import with_min_over_later, with_previous


def _rows():
    rnd = random.Random(11)
    rows = []
    # One key holds most rows, so it spans several partitions; order values repeat.
    for i in range(1200):
        rows.append(("hot", rnd.randrange(300), i, rnd.choice("abcde"), rnd.randrange(10_000)))
    for k in range(40):
        for i in range(rnd.randrange(1, 6)):
            rows.append((f"k{k}", rnd.randrange(20), 5000 + k * 10 + i, rnd.choice("abcde"), rnd.randrange(10_000)))
    return rows


SCHEMA = "K string, T long, Id long, S string, V long"


def test_with_previous_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["Id"]: (r["prev"]["S"] if r["prev"] else None) for r in with_previous(df, "K", ["T", "Id"], ["S"], partitions=6).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for prev, cur in zip([None, *ordered], ordered):
            want[cur[2]] = prev[3] if prev else None
    assert got == want


def test_with_min_over_later_matches_scan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["Id"]: r["m"] for r in with_min_over_later(df, "K", "T", "V", "m", partitions=6).collect()}
    want = {}
    for k, t, i, _, _ in rows:
        later = [r[4] for r in rows if r[0] == k and r[1] > t]
        want[i] = min(later) if later else None
    assert got == want
