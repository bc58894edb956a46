"""Which hearings, people and numbers the reminder lists take. All people, cases and numbers are invented for the test."""

import datetime as dt

from docketflow.operators import reminders
from docketflow.schemas import COURT_TABLES
from docketflow.sources.tables import Tables

RUN_DATE = dt.date(2031, 2, 3)


def court(spark, hearings, phones):
    """One case (5) whose first defendant is party 8; party 9 is a co-defendant. Session 40 has a known room, 41 has none."""
    rows = {
        "lookup_codes": [("CourtRoom", "Q7", "Annex, room 7"), ("Building", "Q7", "Annex")],
        "hearing_types": [(3, "SENT", "Sentencing")],
        "parties": [(8, "Ilse", "Vantongeren"), (9, "Bram", "Okonjo")],
        "cases": [(5, "CR-2030-900005", 8, "CRIMINAL", None)],
        "case_parties": [(70, 5, 8, "DEFENDANT"), (71, 5, 9, "DEFENDANT")],
        "court_sessions": [(40, "Q7", None), (41, "??", None)],
        "party_phones": phones,
        "case_hearings": hearings,
    }
    return Tables(spark, **{name: spark.createDataFrame(data, COURT_TABLES[name].schema) for name, data in rows.items()})


def at(days, hour=0, minute=0, second=0):
    return dt.datetime.combine(RUN_DATE, dt.time(hour, minute, second)) + dt.timedelta(days=days)


def test_only_hearings_of_the_seventh_day_count(spark):
    times = [at(6, 23, 59, 59), at(7), at(7, 9, 30), at(7, 23, 59, 59), at(8), at(0)]
    t = court(spark, [(k, 5, 40, 3, x) for k, x in enumerate(times)], [(1, 8, "CELL", "212-555-0140")])
    assert [r["EventDateTime"] for r in reminders.upcoming_hearing_reminders(t, RUN_DATE).collect()] == times[1:4]


def test_only_the_first_defendants_exact_mobile_types_count(spark):
    phones = [(1, 8, "CELL", "a"), (2, 8, "MOBILE", "b"), (3, 8, "Cell", "c"), (4, 8, "HOME", "d"), (5, 9, "CELL", "e"), (6, 8, "CELL", "a")]
    got = reminders.upcoming_hearing_reminders(court(spark, [(1, 5, 40, 3, at(7, 9))], phones), RUN_DATE).collect()
    assert sorted((r["CasePartyID"], r["PhoneNumber"], r["CourtRoom"]) for r in got) == [(70, "a", "Annex, room 7"), (70, "b", "Annex, room 7")]


def test_unknown_rooms_stay_and_unknown_types_go(spark):
    hearings = [(1, 5, 41, 3, at(7, 9)), (2, 5, 40, 99, at(7, 10)), (3, 6, 40, 3, at(7, 11))]
    got = reminders.upcoming_hearing_reminders(court(spark, hearings, [(1, 8, "CELL", "212-555-0140")]), RUN_DATE).collect()
    assert [(r["EventDateTime"], r["CourtRoom"]) for r in got] == [(at(7, 9), None)]


def test_cleaned_lists_have_each_number_once(spark):
    phones = [(1, 8, "CELL", "(212) 555-0140"), (2, 8, " cell ", "+1 212.555.0140"), (3, 8, "MOBILE", "555-0140"), (4, 8, "FAX", "212-555-0141")]
    got = reminders.clean_reminder_list(court(spark, [(1, 5, 40, 3, at(7, 9))], phones), RUN_DATE).collect()
    assert [r["PhoneE164"] for r in got] == ["+12125550140"]
