"""Personal data in whole texts: certain patterns, and likely spans by weak supervision.

Email and IP addresses, payment card numbers and international phone numbers are
matched by strict patterns and always count. Looser patterns propose further spans:
numbers in national formats, spelled-out addresses, names after a form of address.
Simple labelers (format, gazetteer, context, surroundings) vote on every span, strict
ones included. Expectation-maximisation over the vote patterns of the whole corpus
estimates how reliable each labeler is, without any hand labels; its posteriors train
a logistic span classifier, which decides on the proposed spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketflow.llm.arrowtext import text_slices, whole_texts
from docketflow.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone", "name")
STRICT_KINDS = KINDS[:4]
ADDED_FROM = 0.9

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that fails fails from each of its later digits too, so only its first is tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_PROPOSED = {
    "email": re.compile(r"\b[A-Za-z0-9._-]{1,64} ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63} ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z]{2,10}\b"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "name": re.compile(r"\b(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Señora?|Monsieur|Madame)\b\.? [^\W\d_a-z][^\W\d_]{1,30}(?: [^\W\d_a-z][^\W\d_]{1,30})?"),
}
# A text without any of these strings has no such span; looking for them is far cheaper.
_MARKS = {
    "email": ("(at)", "[at]"), "card": tuple("0123456789"), "phone": tuple("0123456789"),
    "name": ("Mr", "Ms", "Dr", "Prof", "Herr", "Frau", "Señor", "Monsieur", "Madame"),
}
_CUES = {
    "email": r"mail|contact|write|address", "ip": r"\bip\b|server|host|login|client", "card": r"card|visa|credit|payment|karte|tarjeta|carte",
    "phone": r"phone|tel\b|tel\.|call|mobile|fax|telefon|téléphone|teléfono", "name": r"dear|signed|by|with|von|de la|para",
}
_CUES = {k: re.compile(v, re.I) for k, v in _CUES.items()}
_COUNTER_CUES = re.compile(r"version|isbn|order|invoice|item|section|chapter|\bno\.|\bid\b|example", re.I)
# Common top-level domains and first names: the gazetteers.
_DOMAINS = frozenset("com org net edu gov info io de fr es uk eu ch at it nl".split())
_FIRST_NAMES = frozenset(
    "anna maria peter thomas michael john james robert david mary linda susan sarah paul mark laura julia hans "
    "klaus petra sabine jean pierre marie claire sophie luis carlos jose juan carmen ana pablo lucia".split()
)
LABELERS = ("format", "gazetteer", "context", "surroundings")
_ABSTAIN = 2


def passes_luhn(digits: str) -> bool:
    """The check digit of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses, found from their @ signs so that long words cost no more than short ones."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that match a strict pattern and its check, by kind and place."""
    spans = [("email", *x) for x in _emails(text)]
    if re.search("[0-9]", text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            if 13 <= m.end() - m.start() <= 37:
                digits = re.sub("[^0-9]", "", m[0])
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _proposed_spans(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Spans of the looser patterns that touch none that is taken."""
    taken = sorted(taken, key=lambda x: x[1])
    starts, ends = [s for _, s, _ in taken], [-1, *accumulate((e for *_, e in taken), max)]
    for kind, pattern in _PROPOSED.items():
        if not any(mark in text for mark in _MARKS[kind]):
            continue
        for m in pattern.finditer(text):
            if ends[bisect_left(starts, m.end())] <= m.start():  # the furthest end of those that start before it ends
                yield kind, *m.span()


def votes(text: str, kind: str, start: int, end: int, strict: bool) -> tuple[int, ...]:
    """Each labeler's vote on a span: 1 for personal data, 0 against, 2 for none."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    if kind == "email":
        known = span.rpartition(".")[2].strip().lower() in _DOMAINS
    elif kind == "name":
        known = any(w.lower() in _FIRST_NAMES for w in span.split())
    elif kind == "card":
        known = passes_luhn(re.sub("[^0-9]", "", span))
    elif kind == "phone":
        known = not re.match(r"\D*[01]", span) if not strict else _ABSTAIN
    else:
        known = not span.startswith(("0.", "127.", "255."))
    context = 1 if _CUES[kind].search(before) else 0 if _COUNTER_CUES.search(before) else _ABSTAIN
    alone = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
    return int(strict), int(known), context, int(alone)


@dataclass
class SpanModel:
    """Labeler reliabilities, and the weights of the span classifier."""

    reliability: dict[str, tuple[float, float]]
    weights: np.ndarray

    def score(self, kind: str, cast: tuple[int, ...]) -> float:
        return float(1 / (1 + np.exp(-(_features(kind, cast) @ self.weights))))


def _features(kind: str, cast: tuple[int, ...]) -> np.ndarray:
    return np.array([1.0, *(kind == k for k in KINDS), *(v == 1 for v in cast), *(v == 0 for v in cast)])


def fit(patterns: dict[tuple[str, tuple[int, ...]], int], rounds: int = 50) -> SpanModel:
    """Fit the model to the number of spans with each kind and votes.

    A labeler's reliabilities are the chances that it votes for personal data when
    it is, and when it is not. They start out better than even and, with the share of
    personal data, settle by expectation-maximisation.
    """
    keys = list(patterns)
    n = np.array([patterns[k] for k in keys], float)
    cast = np.array([k[1] for k in keys]).reshape(-1, len(LABELERS))
    for_it, told = cast == 1, cast != _ABSTAIN
    yes, no, share = np.full(len(LABELERS), 0.8), np.full(len(LABELERS), 0.2), 0.5
    for _ in range(rounds):
        chance = lambda p: np.where(told, np.where(for_it, p, 1 - p), 1.0).prod(1)
        p = share * chance(yes) / (share * chance(yes) + (1 - share) * chance(no))
        rate = lambda w, usual: (w * n @ for_it + 8 * usual) / (w * n @ told + 8)
        yes, no, share = rate(p, 0.8), rate(1 - p, 0.2), (p @ n + 1) / (n.sum() + 2)
    x = np.array([_features(*k) for k in keys]).reshape(-1, 1 + len(KINDS) + 2 * len(LABELERS))
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton's method for logistic regression on the posteriors
        q = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (n * (p - q)) - weights
        weights += np.linalg.solve((x * (n * q * (1 - q))[:, None]).T @ x + np.eye(x.shape[1]), slope)
    return SpanModel({name: (float(y), float(z)) for name, y, z in zip(LABELERS, yes, no)}, weights)


def _all_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    strict = strict_spans(text)
    yield from ((*s, True) for s in strict)
    yield from ((*s, False) for s in _proposed_spans(text, strict))


def train(docs: DataFrame) -> SpanModel:
    """Fit a span model to the votes on all spans of all documents. No text at all gives a model that adds none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter((s[0], votes(text, *s)) for batch in text_slices(batches) for text in whole_texts(batch["text"]).to_pylist() for s in _all_spans(text))
        yield pa.record_batch({
            "kind": pa.array([k for k, _ in found], pa.string()), "votes": pa.array([v for _, v in found], pa.list_(pa.int32())), "n": pa.array(found.values(), pa.int64()),
        })

    counts = docs.select("text").mapInArrow(count, "kind string, votes array<int>, n long").groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect()
    return fit({(r["kind"], tuple(r["votes"])): r["n"] for r in sorted(counts)})


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Find and mask personal data in every whole text.

    Returns the columns of ``docs`` other than ``text``, then ``spans`` (``kind``,
    ``start`` and exclusive ``end`` in code points, ``strict``; by kind and place) and
    ``masked_text``, in which each span is its kind in angle brackets and of
    overlapping spans the outermost counts. Null texts have no spans and stay null.
    Repeated rows are marked each.
    """
    others = [c for c in docs.columns if c.lower() != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def mask(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
        parts, end = [], 0
        for kind, s, e, _ in sorted(spans, key=lambda x: (x[1], -x[2])):
            if s >= end:
                parts += [text[end:s], f"<{kind.upper()}>"]
            elif e > end:  # it reaches beyond the span before it
                parts += [f"<{kind.upper()}>"]
            end = max(end, e)
        return "".join([*parts, text[end:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kind_type = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])
        for batch in text_slices(batches, "_text"):
            found, masked = [], []
            for text in batch["_text"].to_pylist():
                spans = [s for s in _all_spans(text or "") if s[3] or model.score(s[0], votes(text, *s)) >= ADDED_FROM]
                spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                found.append([dict(zip(("kind", "start", "end", "strict"), s)) for s in spans])
                masked.append(mask(text, spans) if spans else text)
            yield pa.record_batch({"_row": batch["_row"], "spans": pa.array(found, pa.list_(kind_type)), "masked_text": pa.array(masked, pa.string())})

    source = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("_row"), F.col("text").alias("_text"))
    more = StructType.fromDDL("spans array<struct<kind: string, start: int, end: int, strict: boolean>>, masked_text string")
    row = StructType([source.schema["_row"], *more])
    marked = source.mapInArrow(run, row)
    return marked.select(*(F.col("_row")[c].alias(c) for c in others if c.lower() not in ("spans", "masked_text")), "spans", "masked_text")


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of strict matches by kind, and all spans."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = find_personal_data(docs, train(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in STRICT_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
