"""Keyed masking of names, case numbers and free text that keeps how they are written.

All functions are built-in column expressions. The key decides what comes out: with the
same key, equal values are masked alike in every run and table; without it, they cannot be masked
or traced again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketflow.functions.text import trim_ws

# Words that stand for a missing name or a suffix, and so tell nothing about a person.
PLAIN_NAME_WORDS = ("JR", "SR", "II", "III", "IV", "FNU", "LNU", "UNKNOWN", "DEFENDANT", "AKA")
# Entries typed in place of a phone number.
PLAIN_ENTRIES = ("UNKNOWN", "REFUSED", "NONE", "N/A", "TBD")

# A trailing 'x' marks an extension, so no other letter becomes one, nor is it changed.
_LETTERS = "abcdefghijklmnopqrstuvwyz"
# Masked names use no I, R or U: none can turn into a suffix or a placeholder.
_NAME_LETTERS = "ABCDEFGHJKLMNOPQSTVWXYZ"
# Two-digit year, at most three other characters, six-digit sequence.
_CASE_NUMBER = r"^([^0-9]*(?:[0-9]{2})?([0-9]{2})[^0-9]{0,3})([0-9]{6})([^0-9]*)$"


def keyed_number(key: str, *parts: Column) -> Column:
    """A number from 0 to 2**60 - 1 that depends on the key and all parts."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(F.encode(text, "UTF-8"), 256), 1, 15), 16, 10).cast("long")


def _turned(char: Column, alphabet: str, by: Column) -> Column:
    """The character ``by`` places on in the alphabet, which is taken as a ring."""
    at = F.instr(F.lit(alphabet), char)
    return F.substring(F.lit(alphabet), ((at - 1 + by) % len(alphabet) + 1).cast("int"), F.lit(1))


def scrambled(text: Column, key: str, owner: Column) -> Column:
    """Change letters and digits, each by an amount of its own; other characters stay.

    Of one owner, equal texts stay equal and different ones different. Letters keep their
    case. Digits below 2 stay below 2, and such a first digit stays as it is, so a text
    is as valid a phone number as before. What stands for a missing number is kept.
    """
    def plain(t: Column) -> Column:
        return F.upper(trim_ws(t)).isin(*PLAIN_ENTRIES) | ~t.rlike("[1-9A-Za-z]")

    def once(t: Column) -> Column:
        shape = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(t, "[2-9]", "2"), "[a-wyz]", "a"), "[A-WYZ]", "A"), "1", "0")
        first_digit = F.length(F.regexp_extract(t, "^[^0-9]*", 0))

        def change(c: Column, i: Column) -> Column:
            by = keyed_number(key, owner, shape, i)
            return (
                F.when(c.rlike("[a-wyz]"), _turned(c, _LETTERS, by))
                .when(c.rlike("[A-WYZ]"), _turned(c, _LETTERS.upper(), by))
                .when(c.rlike("[2-9]"), _turned(c, "23456789", by))
                .when(c.rlike("[01]") & (i > first_digit), _turned(c, "01", by))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.split(t, ""), change), "")

    # A text that came out as a kept entry is changed again, which keeps different texts different.
    steps = F.sequence(F.lit(1), F.lit(len(PLAIN_ENTRIES) + 1))
    changed = F.aggregate(steps, text, lambda t, i: F.when((i == 1) | plain(t), once(t)).otherwise(t))
    return F.when(plain(text), text).otherwise(changed)


def masked_name(name: Column, key: str) -> Column:
    """Replace each word of a name, keeping its length, capitals and accents, white space, punctuation and suffixes.

    A word is masked alike wherever it stands and whatever its letter case, so people
    entered twice still look alike. Letters of other scripts than Latin become ``x``.
    """
    def word(w: Column) -> Column:
        def letter(c: Column, i: Column) -> Column:
            by = keyed_number(key, F.upper(w), i)
            new = F.substring(F.lit(_NAME_LETTERS), (by % len(_NAME_LETTERS) + 1).cast("int"), F.lit(1))
            return F.when(c.rlike("[A-Z]"), new).when(c.rlike("[a-z]"), F.lower(new)).otherwise((by % 10).cast("string"))

        masked = F.array_join(F.transform(F.split(w, ""), letter), "")
        return F.when(w.rlike("^[A-Za-z0-9]") & ~F.upper(w).isin(*PLAIN_NAME_WORDS), masked).otherwise(w)

    words = F.regexp_extract_all(name, F.lit("[A-Za-z0-9]+|[^A-Za-z0-9]+"), F.lit(0))
    return F.regexp_replace(F.array_join(F.transform(words, word), ""), r"[\p{L}&&[^\p{IsLatin}]]", "x")


def masked_case_number(number: Column, key: str) -> Column:
    """Replace the six-digit sequence of a case number by another, one to one within its year.

    The year and all else stay, so numbers that are equal in another format stay equal.
    Texts without such a sequence are scrambled.
    """
    year, sequence = F.regexp_extract(number, _CASE_NUMBER, 2), F.regexp_extract(number, _CASE_NUMBER, 3).cast("int")

    # Each step adds to one half an amount that depends on the other, so it can be undone: no two sequences meet.
    def mix(halves: Column, step: Column) -> Column:
        added = (halves["a"] + keyed_number(key, year, step, halves["b"]) % 1000) % 1000
        return F.struct(halves["b"].alias("a"), added.cast("int").alias("b"))

    start = F.struct(F.floor(sequence / 1000).cast("int").alias("a"), (sequence % 1000).cast("int").alias("b"))
    new = F.aggregate(F.sequence(F.lit(1), F.lit(4)), start, mix, lambda h: F.lpad((h["a"] * 1000 + h["b"]).cast("string"), 6, "0"))
    replaced = F.concat(F.regexp_extract(number, _CASE_NUMBER, 1), new, F.regexp_extract(number, _CASE_NUMBER, 4))
    return F.when(number.rlike(_CASE_NUMBER), replaced).otherwise(scrambled(number, key, F.lit("case")))
