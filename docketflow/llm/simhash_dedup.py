"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints meet at anchors, the codewords of a covering code. The 64 bits are
cut into three parts of at most 23 bits, and the binary Golay code of length 23
covers each part: every value lies within 3 bits of exactly one codeword. Two
fingerprints that differ in at most 4 bits differ in at most 2 within some two of
the parts, so there they have a common midpoint, 1 bit from each. The midpoint's
codewords lie within the covering radius of it, hence within the radius plus that
1 bit of both fingerprints. Each fingerprint is therefore sent to every pair of
codewords that near, some 30 anchors out of 50 million, and compared only there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm.arrowtext import text_slices, whole_texts
from docketflow.operators.graph import connected_components
from docketflow.session import cut_lineage
from docketflow.sources.tables import table_path

MAX_DISTANCE = 4
SHINGLE_WORDS = 4
HASH_SEED = 42
PARTS = ((0, 22), (22, 21), (43, 21))
GOLAY_LENGTH, GOLAY_RADIUS, GOLAY_POLYNOMIAL = 23, 3, 0b110001110101


def fingerprint(text: bytes) -> int:
    """SimHash of a text's word shingles, letters A to Z in lower case; 0 without a word."""
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(words)][SHINGLE_WORDS - 1 :] or [len(words)]
    digest, view = xxhash.xxh64_intdigest, memoryview(words)
    hashes = np.array([digest(view[s:e], HASH_SEED) for s, e in zip(starts, ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = whole_texts(batch["text"]).cast(pa.large_binary())
            found = np.array([fingerprint(x.as_py()) for x in texts], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """By value of a part: its syndrome. By syndrome: bit errors to the codewords in reach, nearest first.

    A syndrome has one error of up to 3 bits and either none or five of 4 bits;
    missing ones are -1.
    """
    syndromes = np.zeros(1, np.int32)
    remainder = 1
    for _ in range(GOLAY_LENGTH):
        syndromes = np.concatenate([syndromes, syndromes ^ remainder])
        remainder <<= 1
        remainder ^= GOLAY_POLYNOMIAL * (remainder >> (GOLAY_LENGTH // 2) & 1)
    errors = np.full((1 << (GOLAY_LENGTH // 2), 6), -1, np.int64)
    for weight in range(GOLAY_RADIUS + 2):
        for bits in combinations(range(GOLAY_LENGTH), weight):
            error = sum(1 << b for b in bits)
            row = errors[syndromes[error]]
            row[np.argmax(row == -1)] = error
    return syndromes, errors


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of fingerprints: the index of the fingerprint and the number of the anchor, for each."""
    syndromes, errors = _golay()
    near = []
    for start, size in PARTS:
        part = (values >> np.uint64(start)).astype(np.int64) & ((1 << size) - 1)
        error = errors[syndromes[part]]
        near.append(np.where(error < 0, -1, part[:, None] ^ error))
    rows, keys = [], []
    for number, (a, b) in enumerate(combinations(near, 2)):
        choices = [(a[:, 0], b[:, 0])] + [(a[:, k], b[:, 0]) for k in range(1, 6)] + [(a[:, 0], b[:, k]) for k in range(1, 6)]
        for x, y in choices:
            row = np.flatnonzero((x >= 0) & (y >= 0))
            rows.append(row)
            keys.append((number << 2 * GOLAY_LENGTH) + (x[row] << GOLAY_LENGTH) + y[row])
    return np.concatenate(rows), np.concatenate(keys)


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The lowest member of each of ``size`` items' group, when ``a[i]`` and ``b[i]`` belong together."""
    root = np.arange(size)
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root != root[root]).any():
            root = root[root]


def _link(keys: np.ndarray, values: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """Link the near fingerprints of each key (keys are sorted): every linked id with its group's first."""
    size, root, step = len(keys), np.arange(len(keys)), 1
    left = np.arange(size)
    while True:
        left = left[left + step < size]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            break
        close = left[np.bitwise_count(values[left] ^ values[left + step]) <= MAX_DISTANCE]
        if len(close):
            root = _forest(np.concatenate([close, np.arange(size)]), np.concatenate([close + step, root]), size)
        step += 1
    linked = np.flatnonzero(np.bincount(root, minlength=size)[root] > 1)
    return pa.record_batch({"node": ids[linked], "hub": ids[root[linked]]})


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link bucket by bucket; a bucket that goes on in the next batch waits for it."""
    held = None
    for batch in batches:
        now = [batch[c].to_numpy() for c in ("bucket", "fingerprint", "id")]
        held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
        whole = int(np.searchsorted(held[0] == held[0][-1], True)) if len(held[0]) else 0
        if whole:
            yield _link(held[0][:whole], held[1][:whole].view(np.uint64), held[2][:whole])
            held = [x[whole:] for x in held]
    if held is not None and len(held[0]):
        yield _link(held[0], held[1].view(np.uint64), held[2])


def near_duplicates(docs: DataFrame, bucket_rows: int = 20_000) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` that chains of links reach, the document's own included.
    Null and empty texts have fingerprint 0 and link like any other. Repeated rows
    fall into one group. A null ``doc_id`` never names a group unless the group has
    no other.

    Equal fingerprints are one from the start, so copies cost nothing. Anchors with
    more than ``bucket_rows`` different fingerprints are dealt out: their rows fall
    into parts, and each two parts meet in a bucket of their own.
    """
    found = cut_lineage(fingerprints(docs))
    # Grouped by one column more than the last join uses: that join then shuffles both sides
    # itself, and adaptive execution can split a fingerprint that very many documents share.
    distinct = found.groupBy("fingerprint", F.xxhash64("fingerprint").alias("spread")).agg(F.min("doc_id").alias("id")).drop("spread")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = anchors(batch["fingerprint"].to_numpy().view(np.uint64))
            yield pa.record_batch({"anchor": keys, "fingerprint": batch["fingerprint"].take(pa.array(rows)), "id": batch["id"].take(pa.array(rows))})

    met = distinct.where("id is not null").mapInArrow(spread, "anchor long, fingerprint long, id long")
    large = met.groupBy("anchor").count().where(F.col("count") > bucket_rows).select(
        "anchor", F.ceil(F.col("count") / (bucket_rows / 2)).cast("int").alias("parts")
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (
        met.join(large, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("bucket", F.when(F.col("parts") == 1, F.col("anchor")).otherwise(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other"))))
        .select("bucket", "fingerprint", "id")
    )
    links = cut_lineage(dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_link_buckets, "node long, hub long").distinct())
    grouped = connected_components(links.select("node"), links).withColumnRenamed("node", "id")
    group = distinct.join(grouped, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return found.join(group, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
