"""The laws of the masked court copy, on the stored tables and on odd rows."""

import pytest
from pyspark.sql import functions as F

from docketflow.functions.masking import masked_case_number, masked_name
from docketflow.functions.phones import phone_e164, phone_status
from docketflow.operators import cases, parties, reminders
from docketflow.plans.masked_copy import masked_phones, write_masked_copy
from docketflow.schemas import COURT_TABLES
from docketflow.sources.tables import load_tables
from tests.conftest import table_dir

KEY = "made-up key"


def check_phone_laws(before, after):
    entry = lambda df, tag: df.select("PartyPhoneID", F.col("PartyID").alias(f"p{tag}"), F.col("PhoneType").alias(f"y{tag}"), F.col("PhoneNumber").alias(f"t{tag}"), phone_e164("PhoneNumber").alias(f"e{tag}"), phone_status("PhoneNumber").alias(f"s{tag}"))
    rows = entry(before, 0).join(entry(after, 1), "PartyPhoneID").collect()
    assert len(rows) == before.count() == after.count()
    seen = {}
    for r in rows:
        assert (r["p0"], r["y0"], r["s0"]) == (r["p1"], r["y1"], r["s1"]), r
        assert (r["e0"] is None) == (r["e1"] is None)
        if r["e1"]:
            assert r["e1"][5:10] == "55501" and r["e1"] != r["e0"]
        for kind in "te":
            old, new = r[f"{kind}0"], r[f"{kind}1"]
            assert seen.setdefault((r["p0"], kind, "to", old), new) == new, r
            assert seen.setdefault((r["p0"], kind, "from", new), old) == old, r
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lists_and_rules_give_the_same_on_the_copy(spark, scratch, scale):
    real = load_tables(spark, table_dir(scale))
    write_masked_copy(real, scratch, KEY)
    copy = load_tables(spark, scratch)
    for name, spec in COURT_TABLES.items():
        assert copy.get(name).count() == real.get(name).count()
        same = [c for c in spec.columns if c not in ("FirstName", "LastName", "CaseNumber", "PhoneNumber", "JudgeName")]
        assert copy.get(name).select(same).exceptAll(real.get(name).select(same)).isEmpty()
    if scale != "odd":
        check_phone_laws(real.party_phones, copy.party_phones)
    for day in ("2026-03-02", "2025-06-10"):
        for job in (reminders.upcoming_hearing_reminders, reminders.clean_reminder_list):
            assert job(copy, day).count() == job(real, day).count()
    formats = lambda t: sorted(map(tuple, cases.normalize_case_numbers(t.cases).select("CaseID", "NumberFormat", "Collision").collect()), key=repr)
    assert formats(copy) == formats(real)
    parts = lambda t: sorted(map(tuple, parties.clean_names(t.parties).select("PartyID", "Suffix", F.length("FirstName"), F.length("LastName"), F.col("MiddleName").isNull()).collect()), key=repr)
    assert parts(copy) == parts(real)
    kept = copy.parties.select("LastName").intersect(real.parties.select("LastName")).collect()
    assert all(len(r[0] or "") < 3 or "UNKNOWN" in r[0] or r[0].strip().upper() in ("DEFENDANT", "LNU") for r in kept), kept


def test_odd_phone_entries(spark):
    # Made-up entries: many numbers of one party, notes, extensions, and texts that look like a placeholder.
    texts = [f"201-555-01{k:02d}" for k in range(100)] + [f"(201) 555-01{k:02d} x{k}" for k in range(50)]
    texts += ["12015550101", "+1 201.555.0101", "2015550101 mom", "2015550101 dad", "UNKNOWN", "unknown", "refused", "ABCDEFG", "N/A", "A/N", "", " ", "000-000-0000"]
    texts += ["010-000-0000", "100-000-0000", "02015550101", "ask Ann x 12", "ask Bob x 12", "5550101", "5550102", "é 3", "212 555 0101 after 9pm", "x", "X9", "9x"]
    texts += [f"{a}{b}" for a in "ABCXYZ" for b in "ABNOQX"]
    rows = [(k, k % 2 if k > 150 else 1, "CELL", t) for k, t in enumerate(texts + texts[-60:])]
    phones = spark.createDataFrame(rows, COURT_TABLES["party_phones"].schema)
    masked = {r["t0"]: r["t1"] for r in check_phone_laws(phones, masked_phones(phones, KEY))}
    assert all(masked[t] == t for t in ("UNKNOWN", "refused", "N/A", "", " ", "000-000-0000"))
    assert "Ann" not in masked["ask Ann x 12"] and masked["ask Ann x 12"].endswith(" x 12")


def test_names_and_case_numbers(spark):
    names = ["SMITH", "Smith Jr.", " smith ", "O'NEIL, Ann", "JosÃ©", "FNU", "Иван", None, ""]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(masked_name(F.col("n"), KEY)).collect()]
    assert got[0].title() + " Jr." == got[1] and got[2] == f" {got[0].lower()} " and got[0] != "SMITH"
    assert got[3][1] == "'" and got[3][6:8] == ", " and got[4].endswith("Ã©") and got[5:] == ["FNU", "xxxx", None, ""]

    numbers = spark.range(1_000_000).select(F.format_string("CR-2031-%06d", "id").alias("n"))
    masked = numbers.select("n", masked_case_number(F.col("n"), KEY).alias("m"))
    assert masked.where(r"m rlike '^CR-2031-[0-9]{6}$'").select("m").distinct().count() == 1_000_000
    forms = ["CR-2031-000123", "31CR000123", "cr-2031-000123 ", "CR2031000123-A", "31CR000124", "case 7", None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in forms], "n string").select(masked_case_number(F.col("n"), KEY)).collect()]
    new = got[0][-6:]
    assert got[:4] == [f"CR-2031-{new}", f"31CR{new}", f"cr-2031-{new} ", f"CR2031{new}-A"] and new != "000123" and got[4][-6:] != new and got[6] is None
