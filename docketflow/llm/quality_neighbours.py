"""Document quality by the votes of the nearest labelled documents in a latent semantic space.

A document's terms are the shapes of its words (``Aa``, ``a,``, ``A!!``, ``0``) and a
mark for a word that repeats the one before it, weighted by TF-IDF and projected on
the main directions of the labelled documents. Cosines with all labelled vectors are
exact, computed as products of whole blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm.arrowtext import split_words, text_slices
from docketflow.llm.labelled import held_out, labelled_texts
from docketflow.sources.tables import table_path

MAX_EXAMPLES = 4000
MAX_TERMS = 1024
DIMENSIONS = 64
NEIGHBOURS = 25
BLOCK_TEXTS = 512
REPEATED = "(repeated)"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Text and term of every word, and of every word that repeats the one before; the names of the terms."""
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, sign in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")):
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    shapes = shapes.dictionary_encode()
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    again = np.flatnonzero((words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])) + 1
    names = [*shapes.dictionary.to_pylist(), REPEATED]
    term = shapes.indices.to_numpy(zero_copy_only=False)[words.codes]
    return np.append(text, text[again]), np.append(term, np.full(len(again), len(names) - 1)), names


def _document_frequencies(docs: DataFrame) -> DataFrame:
    """The number of documents that hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, term, names = _terms(batch["text"])
            held = np.unique(text * len(names) + term) % len(names)
            found = np.bincount(held, minlength=len(names))
            yield pa.record_batch({"term": pa.array(names, pa.string()), "n": found.astype(np.int64)})

    return docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).where("n > 0")


@dataclass
class QualityModel:
    """Term weights, the projection, and the labelled vectors with their labels."""

    terms: dict[str, int]
    weights: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    prior: float

    def weighted(self, texts: pa.Array) -> np.ndarray:
        """TF-IDF vectors of unit length, a row per text; zero without a known term."""
        text, term, names = _terms(texts)
        known = np.array([self.terms.get(n, -1) for n in names])[term]
        cells = text[known >= 0] * len(self.terms) + known[known >= 0]
        counts = np.bincount(cells, minlength=len(texts) * len(self.terms)).reshape(len(texts), -1)
        return _unit(np.log1p(counts).astype(np.float32) * self.weights)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The similarity-weighted share of good documents among the nearest examples."""
        found = np.full(len(texts), self.prior)
        for at in range(0, len(texts) if len(self.examples) else 0, BLOCK_TEXTS):
            vectors = _unit(self.weighted(texts[at : at + BLOCK_TEXTS]) @ self.projection)
            near = vectors @ self.examples.T
            k = min(NEIGHBOURS, near.shape[1])
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            # A high power of the cosine lets close neighbours outvote distant ones.
            votes = np.maximum(np.take_along_axis(near, best, 1), 0) ** 8
            found[at : at + BLOCK_TEXTS] = ((votes * self.labels[best]).sum(1) + 0.1 * self.prior) / (votes.sum(1) + 0.1)
        return found


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Fit a model: document frequencies over all of ``docs``, and at most ``max_examples`` rows of ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). Without labelled texts every score is 0.5.
    """
    frequencies = _document_frequencies(docs).orderBy(F.desc("n"), "term").limit(MAX_TERMS).collect()
    total = docs.count()
    terms = {r["term"]: k for k, r in enumerate(frequencies)}
    weights = np.log((1 + total) / np.array([r["n"] for r in frequencies] or [1.0])).astype(np.float32)[: len(terms)]
    model = QualityModel(terms, weights, np.zeros((len(terms), 0), np.float32), np.zeros((0, 0), np.float32), np.zeros(0), 0.5)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for at in range(0, batch.num_rows, BLOCK_TEXTS):
                part = batch.slice(at, BLOCK_TEXTS)
                yield pa.record_batch({"doc_id": part["doc_id"].cast(pa.string()), "label": part["label"], "vector": pa.array([v.tobytes() for v in shared.value.weighted(part["text"])], pa.binary())})

    sample = labelled_texts(docs, labels, "quality", max_examples).mapInArrow(vectors, "doc_id string, label int, vector binary").toArrow()
    if not len(sample) or not terms:
        return model
    sample = sample.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    rows = np.frombuffer(b"".join(sample["vector"].to_pylist()), np.float32).reshape(len(sample), -1)
    _, directions = np.linalg.eigh((rows.T @ rows).astype(np.float64))
    model.projection = directions[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    model.examples = _unit(rows @ model.projection)
    model.labels = sample["label"].to_numpy().astype(np.float64)
    model.prior = float(model.labels.mean())
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text, from 0 to 1 (good).

    Texts without a known term, null and empty ones included, get the share of good labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": np.clip(shared.value.scores(batch["text"]), 0, 1)})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside a held-out fifth."""
    docs, labels = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels"))
    scored = score(docs, train(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
