"""Rule-based document quality: a table of thresholds compiled into one Spark projection.

Every measure is a Spark SQL expression over the whole text, so the check runs
without user functions and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.sources.tables import table_path

SYMBOLS = "[#*$%&|<>]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and be by for from he in is it not of on that the this to was with you "
    "auf das dem den der des die ein eine für ist mit nicht sich sie und von zu "
    "au avec dans de des du elle est et la le les pour que qui un une "
    "con del el en es la las los no para por que se su un una y"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes while ``low <= measure <= high``; a missing end does not bind."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None

    def passes(self, at: Column) -> Column:
        ends = [at >= self.low] if self.low is not None else []
        ends += [at <= self.high] if self.high is not None else []
        return reduce(and_, ends, F.lit(True))


BASE_RULES = (
    Rule("few_words", "n_words", low=50),
    Rule("repeated_phrases", "repeat_word_share", high=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "mean_word_chars", low=2, high=15),
    Rule("symbols", "symbols_per_word", high=0.2),
    Rule("stop_words", "stop_word_share", low=0.02),
    Rule("repeated_lines", "dup_line_share", high=0.5),
)


def _words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts and shares that rules refer to, for every whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside three-word windows that the text holds twice
    or more) are zero for null and empty texts, and so are all shares. Columns of
    ``docs`` with such a name are replaced.
    """
    source = docs.select(F.struct("*").alias("_row"), F.coalesce("text", F.lit("")).alias("_text"))
    step = source.withColumn("_words", _words(F.col("_text")))
    step = step.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    step = step.withColumn("_hashes", F.transform("_words", lambda x: F.xxhash64(x)))
    step = step.select(
        "_row",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("_words", lambda x: x.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        # Equal windows of three words become neighbours once sorted by hash.
        F.when(F.size("_words") > 3, F.sort_array(F.transform(
            F.slice("_hashes", 1, F.size("_words") - 2), lambda x, i: F.struct(F.xxhash64(x, F.get("_hashes", i + 1), F.get("_hashes", i + 2)).alias("h"), i.alias("i"))
        ))).alias("_windows"),
    )
    same = lambda x, at: F.coalesce(F.get("_windows", at)["h"] == x["h"], F.lit(False))
    step = step.withColumn("_again", F.sort_array(F.transform(F.filter("_windows", lambda x, at: same(x, at - 1) | same(x, at + 1)), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_again", lambda x, at: F.least(F.lit(3), F.coalesce(F.get("_again", at + 1) - x, F.lit(3)))), F.lit(0), lambda total, x: total + x
    )
    step = step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    share = lambda count, of: F.coalesce(F.try_divide(F.col(count), F.col(of)), F.lit(0.0))
    shares = {
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
    }
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words"]
    taken = {x.lower() for x in (*counts, *shares)}
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c.lower() not in taken]
    return step.select(*kept, *counts, *(x.alias(n) for n, x in shares.items()))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every document and add ``failed_rules``, the names of the rules it fails."""
    measured = measure(docs)
    failed = F.array_compact(F.array(*(F.when(~r.passes(F.col(r.measure)), F.lit(r.name)) for r in rules)))
    return measured.withColumn("failed_rules", failed)


def passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule, unchanged."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    judged = judge(docs.select("text", row), rules).withColumn("turn", F.monotonically_increasing_id())
    # A condition on the row's number keeps the optimizer from moving the filter below the
    # measures, where it would work out each of them again for every rule.
    return judged.where((F.size("failed_rules") == 0) & (F.col("turn") >= 0)).select("row.*")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and verdict of every document."""
    judged = judge(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
    base = F.arrays_overlap("failed_rules", F.array(*(F.lit(r.name) for r in BASE_RULES)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (F.size("failed_rules") == 0).alias("kept"), "failed_rules",
    )
