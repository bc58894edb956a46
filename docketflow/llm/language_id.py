"""Language identification with one character language model per language.

Each model is an interpolated Kneser-Ney model over characters within words,
kept as sorted arrays of packed character n-grams. A text gets the language
whose model has the lowest cross-entropy per character; texts that fit even
that model badly are marked as rejected.

Models keep every n-gram of the corpus. They are made and broadcast in blocks of
bounded size: an n-gram, all that it is interpolated with and the words' n-grams that
need it share the character before the last, so each block scores its part of every
text and the parts add up.

Null texts and texts without a letter have language ``und``, score 0 and are
rejected. Equal cross-entropies go to the language that sorts first. With no
training text at all, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketflow.llm.arrowtext import split_words, sum_by_text, text_slices
from docketflow.session import cut_lineage, fresh_dir
from docketflow.sources.tables import table_path

ORDER = 4
BLOCK_NGRAMS = 4_000_000
UNDETERMINED = "und"
_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def _last(keys: np.ndarray, symbols: int) -> np.ndarray:
    """The last ``symbols`` characters of packed n-grams."""
    return keys & np.uint64((1 << (16 * symbols)) - 1)


def word_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of every word with its end mark, and the index of the word of each.

    Words are lower-cased, characters other than letters count as word ends, and
    each character takes 16 bits, the last one the lowest.
    """
    text = "\0\0\0".join(["", *(w.lower().replace("\0", " ") for w in vocabulary.to_pylist()), ""])
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.cumsum(points == 0) // 3 - 1
    chars = np.where(_LETTER[points], np.maximum(points & 0xFFFF, 1), 0).astype(np.uint64)
    keys = chars.copy()
    for back in range(1, ORDER):
        keys[back:] |= chars[:-back] << np.uint64(16 * back)
    told = _last(keys, 2) != 0  # a letter, or the end right after one
    return keys[told], np.minimum(word[told], len(vocabulary) - 1)


@dataclass
class _Level:
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


def _find(table: np.ndarray, values: np.ndarray, keys: np.ndarray, missing: float) -> np.ndarray:
    if not len(table):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, values[at], missing)


def _discount(once: float, twice: float) -> float:
    """The share of a count that goes to unseen n-grams, from the numbers of n-grams seen once and twice."""
    return once / (once + 2 * twice) if once and twice else 0.5


class KneserNey:
    """Interpolated Kneser-Ney model of one language, from its distinct n-grams and their counts.

    A model of a block of the n-grams needs what the whole language tells: the
    ``discounts`` by n-gram length, and its single ``letters`` with their counts.
    """

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, alphabet: int,
        discounts: dict[int, float] | None = None, letters: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        self.base = 1.0 / alphabet
        self.levels: list[_Level] = []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        for n in range(ORDER, 0, -1):
            if n == 1 and letters:
                keys, counts = letters
            discount = discounts[n] if discounts else _discount((counts == 1).sum(), (counts == 2).sum())
            contexts, at = np.unique(keys >> np.uint64(16), return_inverse=True)
            total, kinds = np.bincount(at, counts), np.bincount(at)
            self.levels.append(_Level(keys, (counts - discount) / total[at], contexts, discount * kinds / total))
            # A shorter n-gram counts the different characters seen before it, not its occurrences.
            if n > 1:
                keys, counts = np.unique(_last(keys, n - 1), return_counts=True)

    def losses(self, keys: np.ndarray) -> np.ndarray:
        """Bits that the model needs for the last character of each n-gram."""
        p = np.full(len(keys), self.base)
        for n, level in zip(range(1, ORDER + 1), reversed(self.levels)):
            gram = _last(keys, n)
            p = _find(level.grams, level.shares, gram, 0.0) + p * _find(level.contexts, level.weights, gram >> np.uint64(16), 1.0)
        return -np.log2(p)


@dataclass
class LanguageModels:
    """The languages, their models in blocks of n-grams, and the highest cross-entropy that each language still accepts."""

    languages: list[str]
    blocks: list[Broadcast[list[KneserNey]]]
    limits: list[float]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch["text"])
        if not len(words.codes):
            continue
        keys, word = word_ngrams(words.vocabulary)
        distinct, at = np.unique(keys, return_inverse=True)
        language = batch["lang"].dictionary_encode()
        of_word = np.repeat(language.indices.to_numpy(zero_copy_only=False), np.diff(words.offsets))
        for k, name in enumerate(language.dictionary.to_pylist()):
            uses = np.bincount(words.codes[of_word == k], minlength=len(words.vocabulary))
            counts = np.bincount(at, uses[word], len(distinct)).astype(np.int64)
            seen = counts > 0
            yield pa.record_batch({"lang": pa.array([name] * int(seen.sum()), pa.string()), "gram": distinct[seen].view(np.int64), "n": counts[seen]})


def _count_shorter(grams: DataFrame, symbols: int) -> DataFrame:
    """The last ``symbols`` characters of n-grams, each counted by the different characters seen before it."""
    return grams.groupBy("lang", F.col("gram").bitwiseAND(F.lit((1 << 16 * symbols) - 1)).alias("gram")).agg(F.count(F.lit(1)).alias("n"))


def train(labelled: DataFrame, block_ngrams: int = BLOCK_NGRAMS, accepted: float = 0.995) -> LanguageModels:
    """Fit the models on all rows of ``labelled`` (``text``, ``lang``), rows with a null in either aside.

    The models hold every n-gram, in blocks of about ``block_ngrams``; only the
    n-grams of one character before the last never part. A language's limit is the
    cross-entropy that the share ``accepted`` of its own texts stays below, taken
    over all of them.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    grams = cut_lineage(labelled.mapInArrow(_count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    by_length = {ORDER: grams}
    for n in range(ORDER - 1, 0, -1):
        by_length[n] = _count_shorter(by_length[n + 1], n)
    seen = [x.groupBy("lang").agg(F.lit(n).alias("length"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"), F.count("n").alias("size")) for n, x in by_length.items()]
    seen = reduce(DataFrame.unionByName, seen).collect()
    languages = sorted({r["lang"] for r in seen})
    discounts = {x: {r["length"]: _discount(r["once"], r["twice"]) for r in seen if r["lang"] == x} for x in languages}
    blocks = sum(r["size"] for r in seen if r["length"] == ORDER) // block_ngrams + 1

    def by_language(counted: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        table = counted.select("lang", "gram", "n").toArrow().combine_chunks()
        names, keys, counts = np.array(table["lang"].to_pylist(), object), table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy()
        order = np.argsort(keys)
        return {x: (keys[order][names[order] == x], counts[order][names[order] == x]) for x in languages}

    letters = by_language(by_length[1])
    alphabet = len(set().union(*(keys.tolist() for keys, _ in letters.values()))) + 1
    before_last = F.shiftright("gram", 16).bitwiseAND(F.lit(0xFFFF))

    def block(number: int) -> Broadcast[list[KneserNey]]:
        counted = by_language(grams.where(before_last % blocks == number))
        return spark.sparkContext.broadcast([KneserNey(*counted[x], alphabet, discounts[x], letters[x]) for x in languages])

    found = LanguageModels(languages, [block(k) for k in range(blocks)], [np.inf] * len(languages))
    own = identify(labelled, found, keep=["lang"]).where("lang = best_lang").groupBy("lang").agg(F.percentile_approx("cross_entropy", accepted).alias("most"))
    most = {r["lang"]: r["most"] for r in own.collect()}
    found.limits = [most.get(x, np.inf) for x in languages]
    return found


def _losses(docs: DataFrame, models: LanguageModels, number: int) -> DataFrame:
    """``docs`` with ``chars`` and ``losses`` (bits by language) instead of ``_text``, as far as block ``number`` tells."""
    shared, blocks = models.blocks[number], len(models.blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            words = split_words(batch["_text"])
            keys, word = word_ngrams(words.vocabulary)
            if blocks > 1:
                own = (keys >> np.uint64(16) & np.uint64(0xFFFF)) % np.uint64(blocks) == number
                keys, word = keys[own], word[own]
            distinct, at = np.unique(keys, return_inverse=True)
            size = len(words.vocabulary)
            per_word = [np.bincount(word, minlength=size)] + [np.bincount(word, m.losses(distinct)[at], size) for m in shared.value]
            chars, *losses = (sum_by_text(x[words.codes].astype(np.float64), words.offsets) for x in per_word)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(losses)
            flat = np.stack(losses, 1).ravel() if losses else np.zeros(0)
            yield pa.record_batch({**{c: batch[c] for c in kept}, "chars": chars, "losses": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))})

    kept = [c for c in docs.columns if c != "_text"]
    return docs.mapInArrow(run, StructType([*(docs.schema[c] for c in kept), *StructType.fromDDL("chars double, losses array<double>")]))


def identify(docs: DataFrame, models: LanguageModels, keep: list[str]) -> DataFrame:
    """The language of every whole text.

    Returns the columns ``keep`` and ``best_lang`` (the closest model), ``score``
    (its posterior probability), ``cross_entropy`` in bits per character, and
    ``rejected``. A kept column with one of these names gives way to the result.
    With more than one block of models the texts are stored once and scanned for each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("_row"), F.col("text").alias("_text"))
    if len(models.blocks) == 1:
        scored = _losses(rows, models, 0)
    else:
        stored = fresh_dir(spark, "numbered-texts")
        rows.withColumn("_id", F.monotonically_increasing_id()).write.parquet(stored)
        rows = spark.read.parquet(stored)
        parts = reduce(DataFrame.unionByName, (_losses(rows.select("_id", "_text"), models, k) for k in range(len(models.blocks))))
        sums = [F.sum(F.col("losses")[k]) for k in range(len(models.languages))]
        scored = parts.groupBy("_id").agg(F.sum("chars").alias("chars"), F.array(*sums).alias("losses")).join(rows.select("_id", "_row"), "_id")
    least = F.array_min("losses")
    names, limits = (F.array(*map(F.lit, x)) for x in ([*models.languages, UNDETERMINED], [*map(float, models.limits), -np.inf]))
    told = (F.col("chars") > 0) & (F.size("losses") > 0)
    best = F.when(told, F.array_position("losses", least)).otherwise(len(models.languages) + 1).cast("int")
    chances = F.aggregate("losses", F.lit(0.0), lambda total, x: total + F.pow(F.lit(2.0), -F.least(x - least, F.lit(1000.0))))
    cross_entropy = F.when(told, least / F.col("chars"))
    found = {
        "best_lang": F.element_at(names, best), "score": F.when(told, 1 / chances).otherwise(0.0), "cross_entropy": cross_entropy,
        "rejected": F.coalesce(cross_entropy > F.element_at(limits, best), F.lit(True)),
    }
    return scored.select(*(F.col("_row")[c].alias(c) for c in keep if c.lower() not in found), *(column.alias(name) for name, column in found.items()))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from models of the documents outside a held-out quarter."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    models = train(docs.where(~held_out))
    found = identify(docs, models, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), F.col("best_lang").alias("lang_pred"), "score", "cross_entropy", "rejected")
