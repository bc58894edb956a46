"""Recognise people who were entered again under a misspelt name.

Two entries may be one person if their full names differ by at most one letter
(missing, added, wrong, or two exchanged) and their birth dates by at most a few
weeks. Such names have a form in common once one letter is left out of each, so an
equi-join on these forms and on spans of birth dates finds every candidate, and
nothing compares all names.

People who share a name and a birth date are one row in that join, however many
there are, so a common or placeholder name cannot crowd a task. They cannot be told
apart either, so nobody is linked to them.

The joins merge sorted rows: a name becomes a row for each of its letters, which Spark's
estimate of a table's size leaves out, so it would collect them on the driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.functions.text import collapse_ws

MAX_DAYS = 31
MAX_CHANCE = 0.25


def _identities(people: DataFrame, key: str) -> DataFrame:
    """Each row's ``key`` with its full name and birth date in comparable form, NULL where there is none."""
    first, last = (F.upper(F.coalesce(collapse_ws(c), F.lit(""))) for c in ("FirstName", "LastName"))
    name = F.nullif(F.concat_ws("|", first, last), F.lit("|"))
    return people.select(key, name.alias("name"), F.unix_date(F.col("BirthDate").cast("date")).alias("born"))


def _forms(name: Column) -> Column:
    """The name, and the name without each of its letters."""
    left_out = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.array_distinct(F.array_append(left_out, name))


def link_people(records: DataFrame, parties: DataFrame, max_days: int = MAX_DAYS, max_chance: float = MAX_CHANCE) -> DataFrame:
    """The known party that each new record belongs to.

    ``records`` has ``RecordID`` and ``parties`` has ``PartyID``, both with
    ``FirstName``, ``LastName`` and ``BirthDate``. Returns one row per row of
    ``records``: ``RecordID`` and ``PartyID``, which is NULL if nobody is similar
    enough, if the two most similar people are equally so, or if a namesake born that
    close is to be expected by chance: the party's namesakes, times the share of all
    birth dates that are as close, exceed ``max_chance``. Closer birth dates count
    first, then equal names. Letter case and outer white space don't matter.
    """
    new = _identities(records, "RecordID")
    known = _identities(parties, "PartyID").dropna().groupBy("name", "born").agg(
        F.min("PartyID").alias("PartyID"), F.max("PartyID").alias("other"), F.count_distinct("PartyID").alias("people")
    )
    namesakes = known.groupBy("name").agg(F.sum("people").alias("namesakes"))
    all_days = known.agg((F.max("born") - F.min("born") + 1).alias("all_days")).scalar()

    span = 2 * max_days + 2
    place = lambda day: F.floor(day / span)
    spans = F.array_distinct(F.array(place(F.col("born") - max_days), place(F.col("born") + max_days)))
    listed = (
        known.join(namesakes.hint("merge"), "name")
        .select(F.col("name").alias("known_name"), F.col("born").alias("known_born"), F.when(F.col("PartyID") == F.col("other"), F.col("PartyID")).alias("PartyID"),
                "namesakes", F.explode(spans).alias("span"))
        .withColumn("form", F.explode(_forms(F.col("known_name")))).withColumn("block", F.xxhash64("form", "span")).drop("form", "span")
    )
    wanted = new.select("name", "born").dropna().distinct().withColumn("form", F.explode(_forms(F.col("name"))))
    wanted = wanted.select("name", "born", F.xxhash64("form", place(F.col("born"))).alias("block"))

    apart = F.abs(F.col("born") - F.col("known_born"))
    likeness = F.struct(apart.alias("days"), (F.col("name") != F.col("known_name")).alias("misspelt"))
    candidates = (
        wanted.join(listed.hint("merge"), "block").where((apart <= max_days) & (F.levenshtein("name", "known_name") <= 2))
        .select("name", "born", likeness.alias("likeness"), F.struct("known_name", "known_born", "PartyID", "namesakes").alias("party")).distinct()
    )
    # Equally similar people leave a smallest and a greatest party that differ.
    best = candidates.groupBy("name", "born", "likeness").agg(F.min("party").alias("party"), F.max("party").alias("last"))
    best = best.groupBy("name", "born").agg(F.min_by(F.struct("likeness", "party", "last"), "likeness").alias("best")).select("name", "born", "best.*")
    chance = F.col("party.namesakes") * (2 * F.col("likeness.days") + 1) / all_days
    linked = best.where((F.col("party") == F.col("last")) & (chance <= max_chance)).select("name", "born", "party.PartyID")
    return new.join(linked.hint("merge"), ["name", "born"], "left").select("RecordID", "PartyID")
