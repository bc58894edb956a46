"""Toxicity by the votes of the nearest labelled documents, found through an inverted index.

Terms are character n-grams within words, so that inflected and disguised forms of an
insult still share terms with known ones, and longer word beginnings, which tell a stem
whose n-grams are all common in its language. Only terms that go with toxic labels count,
weighted by TF-IDF. The labelled documents are indexed by term in blocks, and each block
keeps the highest weight of every term. That bounds the cosine of all its documents, so
blocks that cannot reach the nearest neighbours so far are skipped and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm.arrowtext import mix, split_words, text_slices
from docketflow.llm.labelled import held_out, labelled_texts
from docketflow.llm.language_id import ORDER, word_ngrams
from docketflow.sources.tables import table_path

MAX_EXAMPLES = 20_000
MAX_TERMS = 4000
NEIGHBOURS = 15
BLOCK = 64
MIN_TOXIC_TEXTS = 4
MIN_CHI_SQUARE = 30.0
MIN_RATIO = 3.0
BEGINNINGS = range(ORDER + 1, 2 * ORDER + 1)


def word_terms(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of every word and hashes of its beginnings of 5 to 8 letters, and the index of the word of each."""
    grams, word = word_ngrams(vocabulary)
    ends = np.flatnonzero(grams & np.uint64(0xFFFF) == 0)
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    terms, words = [grams], [word]
    for size in BEGINNINGS:
        long = starts[ends - starts >= size]
        # The first and the last n-gram of a beginning cover all its letters.
        terms.append(mix(mix(grams[long + ORDER - 1]) + np.uint64(size)) + grams[long + size - 1])
        words.append(word[long])
    return np.concatenate(terms), np.concatenate(words)


def _held_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's terms with their counts, as three columns sorted by text and term.

    Given sorted ``known`` terms, only those count and are told by their index.
    """
    words = split_words(texts)
    terms, word = word_terms(words.vocabulary)
    if known is not None:
        at = np.minimum(np.searchsorted(known, terms), max(0, len(known) - 1))
        is_known = known[at] == terms if len(known) else np.zeros(len(terms), bool)
        terms, word = at[is_known].astype(np.uint64), word[is_known]
    names, terms = np.unique(terms, return_inverse=True)
    order = np.argsort(word, kind="stable")
    terms, sizes = terms[order], np.bincount(word, minlength=len(words.vocabulary))
    starts = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    used = np.flatnonzero(sizes[words.codes] > 0)
    codes, text = words.codes[used], text[used]
    size = sizes[codes]
    place = np.arange(size.sum()) + np.repeat(starts[codes] - (np.cumsum(size) - size), size)
    cells = np.sort(np.repeat(text, size) * max(1, len(names)) + terms[place])
    first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[: len(cells)])
    text, term = np.divmod(cells[first], max(1, len(names)))
    return text, names[term], np.diff(np.append(first, len(cells)))


@dataclass
class BlockMaxIndex:
    """Unit vectors of labelled documents, by term in blocks of ``BLOCK`` documents."""

    terms: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    size: int
    ends: np.ndarray = field(init=False)
    highest: np.ndarray = field(init=False)

    def __post_init__(self):
        blocks = -(-self.size // BLOCK)
        self.highest = np.zeros((self.terms, blocks))
        np.maximum.at(self.highest, (self.columns, self.rows // BLOCK), self.values)
        order = np.lexsort((self.rows, self.columns))
        self.rows, self.columns, self.values = self.rows[order], self.columns[order], self.values[order]
        place = self.columns * (blocks + 1) + self.rows // BLOCK
        self.ends = np.searchsorted(place, np.arange(self.terms * (blocks + 1))).reshape(self.terms, -1)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of highest positive cosine and their cosines; ties go to the first document."""
        bounds = weights @ self.highest[terms]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        blocks = np.argsort(-bounds, kind="stable")
        blocks = blocks[: np.count_nonzero(bounds > 0)]
        step = 4
        for at in range(0, len(blocks), step):
            if len(cosines) == k and bounds[blocks[at]] < cosines[-1] - 1e-9:
                break
            some = blocks[at : at + step]
            starts = self.ends[terms[:, None], some].ravel()
            sizes = self.ends[terms[:, None], some + 1].ravel() - starts
            place = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
            sums = np.bincount(self.rows[place], np.repeat(np.repeat(weights, len(some)), sizes) * self.values[place], self.size)
            hit = np.flatnonzero(sums > 0)
            found, cosines = np.append(found, hit), np.append(cosines, sums[hit])
            best = np.lexsort((found, -np.round(cosines, 12)))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines


@dataclass
class ToxicityModel:
    """Known terms and their weights, the index, and each labelled document's id and label."""

    terms: np.ndarray
    weights: np.ndarray
    index: BlockMaxIndex | None
    ids: np.ndarray
    labels: np.ndarray
    prior: float

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and weight of each nonzero cell; vectors have unit length."""
        text, term, count = _held_terms(texts, self.terms)
        term = term.astype(np.int64)
        value = (1 + np.log(count)) * self.weights[term]
        length = np.sqrt(np.bincount(text, value**2, len(texts)))
        return text, term, value / length[text]


def _associated_terms(examples: DataFrame) -> tuple[np.ndarray, float]:
    """Sorted terms that toxic texts hold much more often, and the share of toxic texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, term, _ = _held_terms(batch["text"])
            toxic = batch["label"].to_numpy()[text] == 1
            terms, at = np.unique(term, return_inverse=True)
            hits = np.bincount(at, toxic, len(terms)).astype(np.int64)
            yield pa.record_batch({"term": terms.view(np.int64), "toxic": hits, "clean": np.bincount(at, minlength=len(terms)) - hits})

    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return np.zeros(0, np.uint64), toxic / max(1, clean + toxic)
    a, b = F.col("toxic"), F.col("clean")
    counts = examples.select("text", "label").mapInArrow(count, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    all_texts = float(clean + toxic)
    chi = all_texts * F.pow(a * float(clean) - b * float(toxic), F.lit(2)) / ((a + b) * (all_texts - a - b + 1) * float(clean) * float(toxic))
    chosen = counts.where((a >= MIN_TOXIC_TEXTS) & (a * float(clean) > MIN_RATIO * b * float(toxic))).withColumn("chi", chi).where(F.col("chi") >= MIN_CHI_SQUARE)
    rows = chosen.orderBy(F.desc("chi"), "term").limit(MAX_TERMS).toArrow()
    return np.sort(rows["term"].to_numpy().view(np.uint64)), toxic / all_texts


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Fit a model: document frequencies over all of ``docs``, and at most ``max_examples`` rows of ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 is toxic). Without labels of both kinds
    every text gets the share of toxic labels.
    """
    examples = labelled_texts(docs, labels, "toxic", max_examples)
    terms, share = _associated_terms(examples)
    spark = docs.sparkSession
    model = ToxicityModel(terms, np.ones(len(terms)), None, np.zeros(0), np.zeros(0), share)
    if not len(terms):
        return model
    shared = spark.sparkContext.broadcast(model)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            held, n = np.unique(_held_terms(batch["text"], shared.value.terms)[1].astype(np.int64), return_counts=True)
            yield pa.record_batch({"term": held, "n": n})

    total = docs.count()
    found = docs.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.ones(len(terms))
    held[found["term"].to_numpy()] = found["n"].to_numpy()
    model = ToxicityModel(terms, np.log((1 + total) / held), None, np.zeros(0), np.zeros(0), share)
    weighted = spark.sparkContext.broadcast(model)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, term, value = weighted.value.vectors(batch["text"])
            cuts = np.searchsorted(text, np.arange(1, batch.num_rows))
            yield pa.record_batch({
                "doc_id": batch["doc_id"].cast(pa.int64()), "label": batch["label"],
                "terms": pa.array([x.tolist() for x in np.split(term, cuts)], pa.list_(pa.int64())), "weights": pa.array([x.tolist() for x in np.split(value, cuts)], pa.list_(pa.float64())),
            })

    rows = examples.mapInArrow(vectors, "doc_id long, label int, terms array<long>, weights array<double>").toArrow().to_pylist()
    without = [r["label"] for r in rows if not r["terms"]]
    # Documents with the same main term lie together, so that few blocks reach high bounds.
    rows = sorted((r for r in rows if r["terms"]), key=lambda r: (r["terms"][int(np.argmax(r["weights"]))], r["doc_id"], r["label"]))
    sizes = [len(r["terms"]) for r in rows]
    index = BlockMaxIndex(
        len(terms), np.repeat(np.arange(len(rows)), sizes), np.array([t for r in rows for t in r["terms"]], np.int64), np.array([w for r in rows for w in r["weights"]]), len(rows)
    )
    prior = (sum(without) + share) / (len(without) + 1)
    return ToxicityModel(terms, model.weights, index, np.array([r["doc_id"] for r in rows]), np.array([r["label"] for r in rows], float), prior)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 (toxic) and ``evidence`` of every whole text.

    The score is the share of toxic documents among the nearest labelled ones, each
    counting by its cosine, drawn towards the share among documents without any known
    term. Texts without such a term, null and empty ones included, get just that share.
    The evidence lists the neighbours, nearest first: ``doc_id``, ``cosine``, ``toxic``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_slices(batches):
            scores, near = np.full(batch.num_rows, model.prior), [[] for _ in range(batch.num_rows)]
            if model.index:
                text, term, value = model.vectors(batch["text"])
                for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1) if len(text) else []:
                    found, cosines = model.index.nearest(term[part], value[part], NEIGHBOURS)
                    scores[text[part[0]]] = (cosines @ model.labels[found] + 0.5 * model.prior) / (cosines.sum() + 0.5)
                    near[text[part[0]]] = [{"doc_id": i, "cosine": c, "toxic": bool(y)} for i, c, y in zip(model.ids[found].tolist(), cosines.tolist(), model.labels[found])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": np.clip(scores, 0, 1), "evidence": pa.array(near, evidence)})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, score double, evidence array<struct<doc_id: bigint, cosine: double, toxic: boolean>>")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside a held-out fifth."""
    docs, labels = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels"))
    scored = score(docs, train(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
