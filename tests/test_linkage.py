"""Links of misspelt people, against a comparison of all pairs of made-up people."""

import datetime as dt
import random

from docketflow.operators.linkage import link_people

FIELDS = "FirstName string, LastName string, BirthDate date"
DAY = dt.date(1980, 1, 1)


def comparable(first, last, born):
    name = "|".join(" ".join((x or "").split()).upper() for x in (first, last))
    return (name, (born - DAY).days) if born and name != "|" else None


def forms(name):
    return {name} | {name[:i] + name[i + 1 :] for i in range(len(name))}


def expected(person, parties, max_days, max_chance):
    me = comparable(*person)
    known = {(i, *c) for i, *p in parties if i is not None and (c := comparable(*p))}
    if not me or not known:
        return None
    near = [(abs(born - me[1]), name != me[0], i, name) for i, name, born in known if abs(born - me[1]) <= max_days and forms(name) & forms(me[0])]
    best = [x for x in near if x[:2] == min(near)[:2]]
    if len(best) != 1:
        return None
    days = [born for *_, born in known]
    chance = sum(name == best[0][3] for _, name, _ in known) * (2 * best[0][0] + 1) / (max(days) - min(days) + 1)
    return best[0][2] if chance <= max_chance else None


def test_links_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["", " ", "  "]) + "".join(rng.choice("abAé") for _ in range(rng.randint(2, 4)))
    person = lambda: (word(), word(), DAY + dt.timedelta(rng.randint(0, 900)))
    parties = [(i, *person()) for i in range(250)] + [(900, None, None, DAY), (901, "ab", "ba", None), (None, "ab", "ba", DAY)]
    parties += parties[:20] + [(1000 + i, *p) for i, *p in parties[20:40]]  # repeated rows, and people who can't be told apart
    records = [(i, *person()) for i in range(400)] + [(5000 + i, *p) for i, *p in parties if i is not None] + [(1, None, None, DAY), (2, "ab", None, None)]
    found = link_people(spark.createDataFrame(records, f"RecordID long, {FIELDS}"), spark.createDataFrame(parties, f"PartyID long, {FIELDS}")).collect()
    want = [(i, expected(p, parties, 31, 0.25)) for i, *p in records]
    key = lambda r: (r[0], r[1] is None, r[1] or 0)
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)
    assert 100 < sum(party is not None for _, party in want) < len(want) - 100


def test_common_names_are_not_linked_by_a_date_that_is_only_near(spark):
    parties = [(i, "Ana", "Ruiz", DAY + dt.timedelta(40 * i)) for i in range(200)] + [(900, "Zoe", "Quarles", DAY)]
    records = [(1, "Ana", "Riuz", DAY + dt.timedelta(10)), (2, "ZOE", " Qarles ", DAY + dt.timedelta(10)), (3, "Ana", "Ruz", DAY + dt.timedelta(80))]
    found = link_people(spark.createDataFrame(records, f"RecordID long, {FIELDS}"), spark.createDataFrame(parties, f"PartyID long, {FIELDS}"))
    assert {tuple(r) for r in found.collect()} == {(1, None), (2, 900), (3, 2)}


def test_empty_tables(spark):
    people = spark.createDataFrame([(1, "Ana", "Ruiz", DAY)], f"RecordID long, {FIELDS}")
    parties = people.withColumnRenamed("RecordID", "PartyID")
    assert [tuple(r) for r in link_people(people, parties.limit(0)).collect()] == [(1, None)]
    assert link_people(people.limit(0), parties).isEmpty()


def test_forms_of_names_are_not_broadcast(spark):
    """Each name has a row for each of its letters, and what is broadcast passes whole through Spark's driver."""
    people = spark.range(50).selectExpr("id as RecordID", "'Ana' as FirstName", "concat('Ruiz', char(65 + id % 26)) as LastName", f"date_add(date'{DAY}', int(id * 90)) as BirthDate")
    links = link_people(people, people.withColumnRenamed("RecordID", "PartyID"))
    assert links.where("PartyID = RecordID").count() == 50
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
