"""Merged cases: ids against reference SQL, and the laws of a merge on stored and small made-up tables."""

import pytest

from docketflow.plans import case_merge
from docketflow.sources.tables import load_tables
from tests.conftest import table_dir
from tests.oracle import assert_same, duck, norm_rows
from tests.test_after_sending import at, tables

TABLES = ["cases", "case_hearings", "case_parties", "hearing_outcomes", "sent_messages"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_is_right_and_final(spark, scratch, scale):
    before = load_tables(spark, table_dir(scale))
    ids = case_merge.write_merged_cases(before, f"{scratch}/once")
    assert_same(ids, duck(table_dir(scale)), case_merge.REENTERED_CASE_MERGE_SQL)
    once = load_tables(spark, f"{scratch}/once")
    again = case_merge.write_merged_cases(once, f"{scratch}/twice")
    assert again.where("CaseID <> KeptCaseID or CaseEventID <> KeptCaseEventID").isEmpty()
    twice = load_tables(spark, f"{scratch}/twice")
    for name in TABLES:
        assert norm_rows(once.get(name).collect()) == norm_rows(twice.get(name).collect()), name
    for name in ("hearing_outcomes", "sent_messages"):
        assert before.get(name).count() == once.get(name).count()
    assert once.case_parties.where("PartyID is not null").groupBy("CaseID", "PartyID").count().where("count > 1").isEmpty()


def test_everything_moves_to_the_case_that_is_kept(spark, scratch):
    t = tables(
        spark,
        cases=[(1, "CR-2019-000001", 7, "C", None), (2, " 19CR000001", 7, "C", None), (3, "CR-2019-000001", 8, "C", None), (4, " ", 7, "C", None), (5, "", 7, "C", None)],
        case_hearings=[(10, 2, 1, 1, at(7)), (11, 1, 1, 1, at(7)), (12, 3, 1, 1, at(7)), (13, 99, 1, 1, at(7)), (14, 2, 1, 1, at(8))],
        case_parties=[(1, 2, 7, "DEFENDANT"), (2, 1, 7, "DEFENDANT"), (3, 2, 9, "WITNESS"), (4, 1, None, "X"), (5, 2, None, "X")],
        hearing_outcomes=[(1, 11, "APPEARED", at(7)), (2, 10, "APPEARED", at(7)), (3, 77, "APPEARED", at(7))],
        sent_messages=[(1, 11, "+12015550100", at(6), None)],
    )
    for _ in range(2):  # a second run replaces the first
        ids = case_merge.write_merged_cases(t, scratch)
    assert sorted(map(tuple, ids.collect())) == [(10, 2, 10, 1), (11, 1, 10, 1), (12, 3, 12, 3), (13, 99, 13, 99), (14, 2, 14, 1)]
    merged = load_tables(spark, scratch)
    rows = lambda name, *columns: sorted(map(tuple, merged.get(name).select(*columns).collect()))
    assert rows("cases", "CaseID") == [(1,), (3,), (4,), (5,)]
    assert rows("case_hearings", "CaseEventID", "CaseID") == [(10, 1), (12, 3), (13, 99), (14, 1)]
    assert rows("case_parties", "CasePartyID", "CaseID") == [(1, 1), (3, 1), (4, 1), (5, 1)]
    assert rows("hearing_outcomes", "OutcomeID", "CaseEventID") == [(1, 10), (2, 10), (3, 77)]
    assert rows("sent_messages", "MessageID", "CaseEventID") == [(1, 10)]
