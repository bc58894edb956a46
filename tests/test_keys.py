"""Key numbering against a brute-force sort, with a common order value and ties."""

from docketflow.operators.keys import assign_keys


def test_assign_keys_numbers_after_max_in_order(spark):
    # Most keyless rows share one order value; the note column breaks those ties.
    keyed = [(10, "b", "x"), (3, "a", "y")]
    keyless = [(None, "hot", f"n{i:04d}") for i in range(500)] + [(None, "a", "z"), (None, None, "q"), (None, "c", "m")]
    rows = keyed + keyless
    df = spark.createDataFrame(rows, "ID long, Grp string, Note string")
    got = assign_keys(df, "ID", ["Grp"], partitions=7).collect()
    by_note = {(r["Grp"], r["Note"]): r["AssignedID"] for r in got}
    assert len(got) == len(rows)
    assert by_note[("b", "x")] == 10 and by_note[("a", "y")] == 3
    # Ascending, NULLs first (Spark's default), then the tie-breaking column.
    expected = sorted(keyless, key=lambda r: (r[1] is not None, r[1] or "", r[2]))
    assert [by_note[(g, n)] for _, g, n in expected] == list(range(11, 11 + len(keyless)))
