"""A copy of the court tables for developers, in which nobody can be recognised or called.

Names, case numbers and phone entries are masked with a key; all else, such as keys, links,
codes and dates, is copied. The copy is as dirty as the original: the reminder lists and the cleaning rules
give the same number of rows and the same findings on both.

Every valid number becomes a fictional one (exchange 555, line 0100 to 0199). There are
only 80,000 of these, so they are dealt out per party: different numbers of a party get
different fictional ones, none its own, while two parties may share one.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketflow.functions.masking import keyed_number, masked_case_number, masked_name, scrambled
from docketflow.functions.phones import EXTENSION_PATTERN, dialable_digits, phone_e164
from docketflow.schemas import COURT_TABLES
from docketflow.session import fresh_dir
from docketflow.sources.tables import Tables, load_tables

FICTIONAL_NUMBERS = 80_000  # 800 area codes with 100 lines each
_FICTIONAL = r"^\+1([2-9][0-9]{2})55501([0-9]{2})$"


def fictional_numbers(phones: DataFrame, key: str) -> DataFrame:
    """Each party's valid numbers with a fictional one for each: ``PartyID``, ``PhoneE164``, ``Fictional``.

    A party's numbers take consecutive places in the ring of fictional numbers. The first
    place is keyed, and moved on if it would give some number to itself. A party with more
    valid numbers than there are fictional ones fails the job.
    """
    numbers = phones.select("PartyID", phone_e164("PhoneNumber").alias("PhoneE164")).where("PhoneE164 is not null").distinct()
    order = Window.partitionBy("PartyID").orderBy(keyed_number(key, F.col("PartyID"), F.col("PhoneE164")), "PhoneE164")
    area, line = (F.regexp_extract("PhoneE164", _FICTIONAL, k).try_cast("int") for k in (1, 2))
    ranked = numbers.withColumn("Rank", F.row_number().over(order) - 1).withColumn("Own", (area - 200) * 100 + line)
    ring = F.lit(FICTIONAL_NUMBERS)
    start = keyed_number(key, F.col("PartyID")) % ring
    party = ranked.groupBy("PartyID").agg(F.collect_set(F.pmod(F.col("Own") - F.col("Rank"), ring).cast("long")).alias("Taken"), F.count(F.lit(1)).alias("n"))
    free = F.array_except(F.transform(F.sequence(F.lit(0), F.size("Taken")), lambda k: (start + k) % ring), "Taken")
    first = F.when(F.col("n") <= ring - 1, F.get(free, F.lit(0))).otherwise(F.raise_error(F.lit("a party has more valid numbers than there are fictional ones")))
    place = (F.col("First") + F.col("Rank")) % ring
    number = F.concat(F.lit("+1"), (F.floor(place / 100) + 200).cast("string"), F.lit("55501"), F.lpad((place % 100).cast("string"), 2, "0"))
    return ranked.join(party.select("PartyID", first.alias("First")), "PartyID").select("PartyID", "PhoneE164", number.alias("Fictional"))


def _retyped(body: Column, digits: Column, key: str) -> Column:
    """A typed number with other digits in the places of its own; words around them are scrambled."""
    words = F.when(body.rlike("[A-Za-z]"), scrambled(body, key, F.col("PartyID"))).otherwise(body)
    return F.array_join(F.transform(F.split(words, "[0-9]", -1), lambda piece, i: F.concat(F.when(i > 0, F.substring(digits, i, F.lit(1))).otherwise(F.lit("")), piece)), "")


def masked_phones(phones: DataFrame, key: str) -> DataFrame:
    """Phone entries with other numbers, typed the same way.

    Status, extension and format stay. Two entries of a party have equal texts, or
    equal valid numbers, exactly if they had before.
    """
    number = F.col("PhoneNumber")
    body = F.regexp_replace(number, EXTENSION_PATTERN, "")
    extension = F.substr(number, F.length(body) + 1)
    own = dialable_digits("PhoneNumber")
    digits = F.concat(F.when(F.length(own) == 11, F.lit("1")).otherwise(F.lit("")), F.substr("Fictional", F.lit(3)))
    known = phones.withColumn("PhoneE164", phone_e164("PhoneNumber")).join(fictional_numbers(phones, key), ["PartyID", "PhoneE164"], "left")
    masked = F.when(F.col("Fictional").isNotNull(), _retyped(body, digits, key)).otherwise(scrambled(body, key, F.col("PartyID")))
    return known.withColumn("PhoneNumber", F.concat(masked, extension)).select(phones.columns)


def masked_tables(t: Tables, key: str) -> dict[str, DataFrame]:
    """The eight court tables, masked, with their declared columns. NULLs stay NULL."""
    tables = {name: t.get(name).select(spec.columns) for name, spec in COURT_TABLES.items()}
    names = {c: masked_name(F.col(c), key) for c in ("FirstName", "LastName")}
    return tables | {
        "parties": tables["parties"].withColumns(names),
        "cases": tables["cases"].withColumn("CaseNumber", masked_case_number(F.col("CaseNumber"), key)),
        "court_sessions": tables["court_sessions"].withColumn("JudgeName", masked_name(F.col("JudgeName"), key)),
        "party_phones": masked_phones(tables["party_phones"], key),
    }


def write_masked_copy(t: Tables, folder: str, key: str | None = None) -> None:
    """Write the masked tables as ``<table>.parquet`` into ``folder``, replacing those of an earlier copy.

    Without a ``key`` each copy is masked in its own way. Whoever has the key can tell
    which entry a known number or name became, so keep it from the copy's users.
    """
    for name, table in masked_tables(t, key or secrets.token_hex(16)).items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def run_masked_court_copy(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """Write a masked copy of all court tables and return its phone entries."""
    copy = fresh_dir(spark, "masked-copy")
    write_masked_copy(load_tables(spark, path), copy, key)
    return load_tables(spark, copy).party_phones
