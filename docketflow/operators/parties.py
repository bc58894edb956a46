"""Party-name cleaning and party-level duplicate detection.

Name repair runs as one projection of built-in expressions: mis-decoded
UTF-8 is re-read, white space is normalised, ``LAST, FIRST`` is split,
placeholders become NULL, suffixes move out of the last name, extra first
names become the middle name, and all-capital parts are title-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions.phones import phone_e164
from docketflow.functions.text import collapse_ws
from docketflow.operators.graph import connected_components, with_component_sizes
from docketflow.sources.tables import read_table

# Name suffixes recognised at the end of a last name, and how they are written.
SUFFIXES = {"JR": "Jr", "JR.": "Jr", "SR": "Sr", "SR.": "Sr", "II": "II", "III": "III", "IV": "IV"}
# Placeholders for an unknown first or last name.
UNKNOWN_FIRST = "FNU"
UNKNOWN_LAST = "LNU"


def repair_mojibake(c: Column) -> Column:
    """Re-read text that is UTF-8 bytes decoded as Latin-1, when that is valid UTF-8.

    Only strings made wholly of Latin-1 characters, with at least one outside
    ASCII, are candidates (encoding anything else to Latin-1 would fail);
    others, and candidates whose bytes are not valid UTF-8, stay unchanged.
    """
    candidate = c.rlike("^[\\x{00}-\\x{FF}]*$") & c.rlike("[\\x{80}-\\x{FF}]")
    reread = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.when(candidate, F.coalesce(reread, c)).otherwise(c)


def title_case_if_upper(c: Column) -> Column:
    """Title-case a part written wholly in capitals; restart after space, hyphen, apostrophe."""
    lowered = F.lower(c)
    chars = F.split(lowered, "")
    titled = F.array_join(
        F.transform(
            chars,
            lambda ch, i: F.when(
                (i == 0) | F.substring(lowered, i, 1).isin(" ", "-", "'"), F.upper(ch)
            ).otherwise(ch),
        ),
        "",
    )
    all_caps = (c == F.upper(c)) & (c != F.lower(c))
    return F.when(all_caps, titled).otherwise(c)


def _null_if_blank(c: Column) -> Column:
    return F.when(c != "", c)


def clean_names(parties: DataFrame) -> DataFrame:
    """PartyID with cleaned FirstName, MiddleName, LastName and Suffix."""
    first0 = collapse_ws(repair_mojibake(F.col("FirstName")))
    last0 = collapse_ws(repair_mojibake(F.col("LastName")))
    df = parties.select("PartyID", first0.alias("f"), last0.alias("l"))

    comma_split = (F.coalesce(F.col("f"), F.lit("")) == "") & (F.size(F.split(F.col("l"), ",", -1)) == 2)
    df = df.select(
        "PartyID",
        F.when(comma_split, collapse_ws(F.split(F.col("l"), ",").getItem(1))).otherwise(F.col("f")).alias("f"),
        F.when(comma_split, collapse_ws(F.split(F.col("l"), ",").getItem(0))).otherwise(F.col("l")).alias("l"),
    )
    df = df.select(
        "PartyID",
        F.when(F.upper("f") != UNKNOWN_FIRST, F.col("f")).alias("f"),
        F.when(F.upper("l") != UNKNOWN_LAST, F.col("l")).alias("l"),
    )

    words = F.split(F.col("l"), " ")
    last_word = F.upper(F.element_at(words, -1))
    suffix_map = F.create_map(*[x for kv in SUFFIXES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    suffix = F.element_at(suffix_map, last_word)
    has_suffix = F.col("l").isNotNull() & suffix.isNotNull()
    df = df.select(
        "PartyID",
        "f",
        F.when(has_suffix, F.array_join(F.slice(words, 1, F.size(words) - 1), " ")).otherwise(F.col("l")).alias("l"),
        F.when(has_suffix, suffix).alias("Suffix"),
    )

    fwords = F.split(F.col("f"), " ")
    df = df.select(
        "PartyID",
        F.element_at(fwords, 1).alias("f"),
        F.when(F.size(fwords) > 1, F.array_join(F.slice(fwords, 2, F.size(fwords)), " ")).alias("m"),
        "l",
        "Suffix",
    )
    return df.select(
        "PartyID",
        title_case_if_upper(_null_if_blank(F.col("f"))).alias("FirstName"),
        title_case_if_upper(_null_if_blank(F.col("m"))).alias("MiddleName"),
        title_case_if_upper(_null_if_blank(F.col("l"))).alias("LastName"),
        "Suffix",
    )


def duplicate_party_groups(parties: DataFrame, phones: DataFrame) -> DataFrame:
    """(name key, valid number) pairs shared by two or more distinct parties."""
    names = parties.select(
        "PartyID", F.concat(F.upper(collapse_ws("FirstName")), F.lit("|"), F.upper(collapse_ws("LastName"))).alias("NameKey")
    )
    numbers = phones.select("PartyID", phone_e164("PhoneNumber").alias("PhoneE164")).where(
        F.col("PhoneE164").isNotNull()
    )
    return (
        names.join(numbers, "PartyID")
        .where(F.col("NameKey").isNotNull())
        .groupBy("NameKey", "PhoneE164")
        .agg(F.countDistinct("PartyID").alias("PartyCount"), F.min("PartyID").alias("MinPartyID"))
        .where(F.col("PartyCount") >= 2)
    )


def party_identity_clusters(parties: DataFrame, phones: DataFrame) -> DataFrame:
    """Connected groups of parties linked by a shared valid number and equal last name."""
    last_keys = parties.select("PartyID", F.upper(collapse_ws("LastName")).alias("LastKey"))
    numbers = phones.select("PartyID", phone_e164("PhoneNumber").alias("PhoneE164")).where(
        F.col("PhoneE164").isNotNull()
    )
    edges = (
        last_keys.join(numbers, "PartyID")
        .where(F.col("LastKey").isNotNull())
        .select(F.col("PartyID").alias("node"), F.concat_ws("|", "PhoneE164", "LastKey").alias("hub"))
    )
    labels = with_component_sizes(connected_components(parties.select(F.col("PartyID").alias("node")), edges))
    return parties.select("PartyID").join(
        labels.select(F.col("node").alias("PartyID"), F.col("component").alias("ClusterID"), F.col("size").alias("ClusterSize")),
        "PartyID",
    )


def multi_case_defendants(cases: DataFrame) -> DataFrame:
    """Parties who are first defendant on two or more cases, with their filing span."""
    return (
        cases.groupBy(F.col("FirstDefendantID").alias("PartyID"))
        .agg(
            F.count(F.lit(1)).alias("CaseCount"),
            F.min("FiledDate").alias("FirstFiled"),
            F.max("FiledDate").alias("LastFiled"),
            F.count_if(F.col("FiledDate").isNull()).alias("NullFiledCount"),
        )
        .where((F.col("CaseCount") >= 2) & F.col("PartyID").isNotNull())
    )


def run_clean_party_names(spark: SparkSession, path: str) -> DataFrame:
    return clean_names(read_table(spark, path, "parties"))


def run_duplicate_party_groups(spark: SparkSession, path: str) -> DataFrame:
    return duplicate_party_groups(read_table(spark, path, "parties"), read_table(spark, path, "party_phones"))


def run_party_identity_clusters(spark: SparkSession, path: str) -> DataFrame:
    return party_identity_clusters(read_table(spark, path, "parties"), read_table(spark, path, "party_phones"))


def run_multi_case_defendants(spark: SparkSession, path: str) -> DataFrame:
    return multi_case_defendants(read_table(spark, path, "cases"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_E164 = (
    "regexp_extract(regexp_replace(regexp_replace(pp.PhoneNumber, '(?i)\\s*(?:ext\\.?|x)\\s*([0-9]+)\\s*$', ''),"
    " '[^0-9]', '', 'g'), '^1?([2-9][0-9]{{2}}[2-9][0-9]{{6}})$', 1)"
)
_KEY = "upper(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

DUPLICATE_PARTY_GROUPS_SQL = (
    "SELECT " + _KEY.format(c="p.FirstName") + " || '|' || " + _KEY.format(c="p.LastName") + " AS NameKey, "
    "'+1' || " + _E164 + " AS PhoneE164, count(DISTINCT p.PartyID) AS PartyCount, min(p.PartyID) AS MinPartyID "
    "FROM parties p JOIN party_phones pp ON pp.PartyID = p.PartyID "
    "WHERE " + _E164 + " <> '' AND p.FirstName IS NOT NULL AND p.LastName IS NOT NULL "
    "GROUP BY 1, 2 HAVING count(DISTINCT p.PartyID) >= 2"
)

MULTI_CASE_DEFENDANTS_SQL = """
SELECT FirstDefendantID AS PartyID, count(*) AS CaseCount, min(FiledDate) AS FirstFiled, max(FiledDate) AS LastFiled,
       count(*) FILTER (WHERE FiledDate IS NULL) AS NullFiledCount
FROM cases WHERE FirstDefendantID IS NOT NULL GROUP BY FirstDefendantID HAVING count(*) >= 2
"""
