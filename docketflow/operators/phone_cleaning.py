"""Phone-entry cleaning and profiling jobs.

Each job is a whole-table projection or aggregation of built-in expressions
(see ``docketflow.functions.phones`` for the parsing rules). Aggregations key
on (party, number) or on the number alone; partial aggregation collapses a
hot value, such as a shared institution line, before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketflow.functions.phones import (
    canonical_phone_type,
    is_strict_type,
    is_textable,
    phone_e164,
    phone_extension,
    phone_status,
)
from docketflow.operators.coverage import E164_SQL, TEXTABLE_SQL
from docketflow.sources.tables import read_table


def normalize_phones(phones: DataFrame) -> DataFrame:
    """PartyPhoneID with its E.164 number, extension and parse status."""
    return phones.select(
        "PartyPhoneID",
        phone_e164("PhoneNumber").alias("PhoneE164"),
        phone_extension("PhoneNumber").alias("PhoneExt"),
        phone_status("PhoneNumber").alias("PhoneStatus"),
    )


def canonical_phone_types(phones: DataFrame) -> DataFrame:
    """Canonical type, whether it can take a text, and whether the strict filter misses it."""
    textable = F.coalesce(is_textable("PhoneType"), F.lit(False))
    return phones.select(
        "PartyPhoneID",
        canonical_phone_type("PhoneType").alias("CanonicalType"),
        textable.alias("Textable"),
        (textable & ~F.coalesce(is_strict_type("PhoneType"), F.lit(False))).alias("MissedByStrict"),
    )


def valid_entries(phones: DataFrame) -> DataFrame:
    """Entries of any type that parse to an E.164 number."""
    return phones.withColumn("PhoneE164", phone_e164("PhoneNumber")).where(F.col("PhoneE164").isNotNull())


def dedupe_phones(phones: DataFrame) -> DataFrame:
    """One row per (party, valid number): the first entry's id and the entry count."""
    return (
        valid_entries(phones)
        .groupBy("PartyID", "PhoneE164")
        .agg(F.min("PartyPhoneID").alias("FirstPartyPhoneID"), F.count(F.lit(1)).alias("EntryCount"))
    )


def phone_shape(number: F.Column) -> F.Column:
    """Digits 0-9 become 9 and letters of any script become A; the rest stays."""
    return F.regexp_replace(F.regexp_replace(number, "[0-9]", "9"), r"\p{L}", "A")


def phone_format_profile(phones: DataFrame) -> DataFrame:
    """Entries and distinct parties per typed shape of the number."""
    return (
        phones.select(phone_shape(F.col("PhoneNumber")).alias("PhoneShape"), "PartyID")
        .groupBy("PhoneShape")
        .agg(F.count(F.lit(1)).alias("EntryCount"), F.countDistinct("PartyID").alias("PartyCount"))
    )


def shared_phone_numbers(phones: DataFrame) -> DataFrame:
    """Valid numbers on file for two or more distinct parties."""
    return (
        valid_entries(phones)
        .groupBy("PhoneE164")
        .agg(F.countDistinct("PartyID").alias("PartyCount"), F.count(F.lit(1)).alias("EntryCount"))
        .where(F.col("PartyCount") >= 2)
    )


def preferred_contact_number(phones: DataFrame) -> DataFrame:
    """Per party, the earliest-entered valid textable number and the count of such numbers."""
    entries = valid_entries(phones.where(is_textable("PhoneType")))
    return (
        entries.groupBy("PartyID")
        .agg(
            F.min(F.struct("PartyPhoneID", "PhoneE164")).alias("first"),
            F.countDistinct("PhoneE164").alias("NumberCount"),
        )
        .select(
            "PartyID",
            F.col("first.PartyPhoneID").alias("PreferredPartyPhoneID"),
            F.col("first.PhoneE164").alias("PhoneE164"),
            "NumberCount",
        )
    )


# A sketch of this many strings has 16384 slots.
FREQUENT_ITEMS_TRACKED = 10_000


def frequent_phone_entries(phones: DataFrame, support: float = 0.01) -> DataFrame:
    """Raw number strings entered more often than ``support`` of all entries.

    One pass keeps a frequent-items sketch per task, so no string is shuffled.
    The sketch counts too high by at most 3.5 / 16384 (0.02%) of all entries.
    The threshold lies 5% below ``support``; strings between the two may appear.
    """
    most = int(1 / (0.95 * support)) + 1
    found = phones.select(
        F.expr(f"approx_top_k(PhoneNumber, {most}, {FREQUENT_ITEMS_TRACKED})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return (
        found.select(F.explode("top").alias("entry"), "total")
        .where(F.col("entry.count") > F.lit(0.95 * support) * F.col("total"))
        .select(F.col("entry.item").alias("PhoneNumber"), F.col("entry.count").cast("double").alias("ApproxCount"))
    )


def stratified_phone_sample(phones: DataFrame, k: int = 100, seed: int = 17, buckets: int = 64) -> DataFrame:
    """Up to ``k`` entries per parse status, chosen uniformly at random.

    Each entry gets a seeded hash as its random key, so the sample does not
    depend on partitioning or task retries. The k smallest keys per status are
    found in two rounds: first within (status, hash bucket), so no single
    status, however common, lands in one task; then over the at most
    ``buckets * k`` survivors of each status. Each round keeps only its top
    ``k`` per group within every task before shuffling, so the table itself
    is never shuffled.
    """
    entries = phones.select(
        "PartyPhoneID",
        "PhoneNumber",
        phone_status("PhoneNumber").alias("PhoneStatus"),
        F.xxhash64(F.lit(seed), "PartyPhoneID", "PhoneNumber").alias("u"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "PartyPhoneID"), F.lit(buckets)).alias("b"),
    )
    order = [F.col("u"), F.col("PartyPhoneID"), F.col("PhoneNumber")]
    # Repeated entries share a dense rank, so copies never push a distinct
    # entry out of the first round; they collapse among the few survivors.
    first = (
        entries.withColumn("r", F.dense_rank().over(Window.partitionBy("PhoneStatus", "b").orderBy(*order)))
        .where(F.col("r") <= k)
        .drop("r")
        .distinct()
    )
    final = first.withColumn("r", F.row_number().over(Window.partitionBy("PhoneStatus").orderBy(*order))).where(
        F.col("r") <= k
    )
    return final.select("PartyPhoneID", "PhoneStatus", "PhoneNumber")


def run_normalize_phones(spark: SparkSession, path: str) -> DataFrame:
    return normalize_phones(read_table(spark, path, "party_phones"))


def run_canonical_phone_types(spark: SparkSession, path: str) -> DataFrame:
    return canonical_phone_types(read_table(spark, path, "party_phones"))


def run_dedupe_phones(spark: SparkSession, path: str) -> DataFrame:
    return dedupe_phones(read_table(spark, path, "party_phones"))


def run_phone_format_profile(spark: SparkSession, path: str) -> DataFrame:
    return phone_format_profile(read_table(spark, path, "party_phones"))


def run_shared_phone_numbers(spark: SparkSession, path: str) -> DataFrame:
    return shared_phone_numbers(read_table(spark, path, "party_phones"))


def run_preferred_contact_number(spark: SparkSession, path: str) -> DataFrame:
    return preferred_contact_number(read_table(spark, path, "party_phones"))


def run_frequent_phone_entries(spark: SparkSession, path: str) -> DataFrame:
    return frequent_phone_entries(read_table(spark, path, "party_phones"))


def run_stratified_phone_sample(spark: SparkSession, path: str, k: int = 100, seed: int = 17) -> DataFrame:
    return stratified_phone_sample(read_table(spark, path, "party_phones"), k, seed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_EXT_SQL = "regexp_extract(PhoneNumber, '(?i)\\s*(?:ext\\.?|x)\\s*([0-9]+)\\s*$', 1)"
_DIGITS_SQL = "regexp_replace(regexp_replace(PhoneNumber, '(?i)\\s*(?:ext\\.?|x)\\s*([0-9]+)\\s*$', ''), '[^0-9]', '', 'g')"

NORMALIZE_PHONES_SQL = (
    "SELECT PartyPhoneID, CASE WHEN " + E164_SQL + " <> '' THEN '+1' || " + E164_SQL + " END AS PhoneE164, "
    "CASE WHEN " + _EXT_SQL + " <> '' THEN " + _EXT_SQL + " END AS PhoneExt, "
    "CASE WHEN PhoneNumber IS NULL OR regexp_replace(PhoneNumber, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty' "
    "WHEN NOT regexp_matches(PhoneNumber, '[0-9]') THEN 'placeholder' "
    "WHEN length(" + _DIGITS_SQL + ") < 10 THEN 'truncated' "
    "WHEN " + E164_SQL + " = '' THEN 'invalid' ELSE 'valid' END AS PhoneStatus FROM party_phones"
)

CANONICAL_PHONE_TYPES_SQL = (
    "SELECT PartyPhoneID, upper(regexp_replace(regexp_replace(PhoneType, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS CanonicalType, "
    "coalesce(" + TEXTABLE_SQL + ", false) AS Textable, "
    "coalesce(" + TEXTABLE_SQL + ", false) AND NOT coalesce(PhoneType IN ('CELL', 'MOBILE'), false) AS MissedByStrict "
    "FROM party_phones"
)

DEDUPE_PHONES_SQL = (
    "SELECT PartyID, '+1' || " + E164_SQL + " AS PhoneE164, min(PartyPhoneID) AS FirstPartyPhoneID, count(*) AS EntryCount "
    "FROM party_phones WHERE " + E164_SQL + " <> '' GROUP BY 1, 2"
)

PHONE_FORMAT_PROFILE_SQL = (
    "SELECT regexp_replace(regexp_replace(PhoneNumber, '[0-9]', '9', 'g'), '\\pL', 'A', 'g') AS PhoneShape, "
    "count(*) AS EntryCount, count(DISTINCT PartyID) AS PartyCount FROM party_phones GROUP BY 1"
)

SHARED_PHONE_NUMBERS_SQL = (
    "SELECT '+1' || " + E164_SQL + " AS PhoneE164, count(DISTINCT PartyID) AS PartyCount, count(*) AS EntryCount "
    "FROM party_phones WHERE " + E164_SQL + " <> '' GROUP BY 1 HAVING count(DISTINCT PartyID) >= 2"
)

PREFERRED_CONTACT_NUMBER_SQL = (
    "SELECT PartyID, min(PartyPhoneID) AS PreferredPartyPhoneID, "
    "arg_min('+1' || " + E164_SQL + ", (PartyPhoneID, '+1' || " + E164_SQL + ")) AS PhoneE164, "
    "count(DISTINCT " + E164_SQL + ") AS NumberCount "
    "FROM party_phones WHERE " + TEXTABLE_SQL + " AND " + E164_SQL + " <> '' GROUP BY PartyID"
)
