"""Audits on small made-up rows, and how much of a table their tasks hold."""

from docketflow.operators import audits
from docketflow.plans.loading import load_court_tables
from docketflow.schemas import COURT_TABLES


def tables(spark, **rows):
    return {name: spark.createDataFrame(r, COURT_TABLES[name].schema) for name, r in rows.items()}


def plan_after(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_orphans_are_counted_without_joining_child_rows(spark):
    t = tables(
        spark, parties=[(1, "Ana", "Ruiz"), (1, "Ana", "Ruiz"), (None, "Zoe", "Quarles")],
        cases=[(1, "A", 1, None, None), (2, "B", 7, None, None), (3, "C", None, None, None)],
        case_parties=[(1, 1, 7, None), (2, 1, 7, None), (3, 9, 1, None), (4, 2, 8, None)],
    )
    found = audits.orphan_keys(t)
    assert "Join" not in plan_after(found)
    assert sorted(map(tuple, found.collect())) == [
        ("case_parties", "CaseID", 9, 1), ("case_parties", "PartyID", 7, 2), ("case_parties", "PartyID", 8, 1), ("cases", "FirstDefendantID", 7, 1),
    ]


def test_keys_of_large_tables_are_dealt_out_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(audits, "KEYS_PER_TASK", 10)
    t = tables(spark, parties=[(i, "Ana", "Ruiz") for i in [*range(94), 5, 5, None, None]])
    found = audits.repeated_keys(t)
    plan = plan_after(found)
    assert "hashpartitioning(PartyID" in plan and ", 10), REPARTITION_BY_NUM" in plan and "coalesced" not in plan
    assert [tuple(r) for r in found.collect()] == [("parties", "PartyID", "5", 3)]


def test_rows_that_name_a_parent_are_dealt_out_by_their_own_key(spark, monkeypatch):
    monkeypatch.setattr(audits, "KEYS_PER_TASK", 10)
    t = tables(spark, parties=[(i, "Ana", "Ruiz") for i in range(30)], cases=[(i, f"CR-{i}", 99 if i % 2 else i, None, None) for i in range(1, 41)])
    found = audits.orphan_keys(t)
    plan = plan_after(found)
    assert "hashpartitioning(PartyID" in plan and "hashpartitioning(CaseID" in plan and ", 4), REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, found.collect())) == [("cases", "FirstDefendantID", k, n) for k, n in [*((k, 1) for k in range(30, 41, 2)), (99, 20)]]


def test_a_load_counts_violations_across_all_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(audits, "KEYS_PER_TASK", 10)
    # Made-up rows: two people share a key, and one case names a person who is not there.
    rows = {name: [] for name in COURT_TABLES} | {
        "parties": [(i, "Ana", "Ruiz") for i in [*range(40), 5]], "cases": [(i, f"CR-{i}", i, "CRIMINAL", None) for i in range(41)],
    }
    for name, df in tables(spark, **rows).items():
        df.write.parquet(f"{scratch}/in/{name}.parquet")
    loaded = {r["TableName"]: tuple(r)[1:] for r in load_court_tables(spark, f"{scratch}/in", f"{scratch}/store").collect()}
    assert loaded["parties"] == (41, 41, 2) and loaded["cases"] == (41, 41, 1) and loaded["case_hearings"] == (0, 0, 0)
