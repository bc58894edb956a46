"""Documents that hold passages of benchmark items, also when parts are reordered.

Runs of a few words that a document and an item share are seeds. Greedy string
tiling then covers the item: the longest common run is marked in both, then the
longest among the words that are left, until no run of the seeds' length remains.
The share of the item's words under tiles decides, so the order of its sentences
does not matter. Common runs are found by a rolling Karp-Rabin hash.

The benchmark is the query set and the documents are scanned against it. It is
broadcast in blocks of bounded size, one scan for each, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm.arrowtext import hash_words, plain_words, rolling_hash, split_words, text_slices
from docketflow.sources.tables import table_path

MIN_RUN = 5
MIN_COVERAGE = 0.5
BLOCK_BYTES = 32 << 20
_BASE = 0x9E3779B97F4A7C15
_FILTER_BITS = 22


class _Runs:
    """Every run of ``length`` words inside one of some texts: its hash, text and place."""

    def __init__(self, column: pa.Array, length: int):
        words = plain_words(split_words(column))
        text = np.repeat(np.arange(len(column)), np.diff(words.offsets))
        hashes = rolling_hash(hash_words(words.vocabulary)[words.codes, 0], length, _BASE)
        inside = np.flatnonzero(text[: len(hashes)] == text[length - 1 :]) if len(hashes) else np.zeros(0, np.int64)
        self.hashes, self.text = hashes[inside], text[inside]
        self.at = inside - words.offsets[self.text]
        self.sizes = np.diff(words.offsets)


def tile(document: np.ndarray, item: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling from seeds: ``document[i]`` and ``item[i]`` start equal runs of ``length`` words.

    Returns the tiles as start in the document, start in the item, and length,
    longest first; equal lengths go by place.
    """
    order = np.lexsort((document, document - item))
    document, item = document[order], item[order]
    breaks = np.flatnonzero((np.diff(document) != 1) | (np.diff(item) != 1)) + 1
    starts, ends = np.append(0, breaks), np.append(breaks, len(document))
    runs = [(-(e - s + length - 1), int(document[s]), int(item[s])) for s, e in zip(starts.tolist(), ends.tolist())]
    heapify(runs)
    marked: tuple[set[int], set[int]] = (set(), set())
    tiles = []
    while runs:
        size, d, t = heappop(runs)
        free = [d + k not in marked[0] and t + k not in marked[1] for k in range(-size)]
        if all(free):
            tiles.append((d, t, -size))
            marked[0].update(range(d, d - size))
            marked[1].update(range(t, t - size))
            continue
        start = None
        for k, is_free in enumerate([*free, False]):  # what is left of the run competes again
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= length:
                    heappush(runs, (start - k, d + start, t + start))
                start = None
    return tiles


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_run: int = MIN_RUN, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The benchmark items that each document holds.

    Words are compared in lower case and without punctuation. Returns ``doc_id``,
    ``item_id``, ``item_words``, ``covered_words`` and ``coverage`` for each document
    and item of which tiles of at least ``min_run`` words cover the share
    ``min_coverage``. Null and empty texts match nothing, and neither do items
    shorter than ``min_run`` words. Repeated rows are reported each.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    keys = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()

    def scan(block: int) -> DataFrame:
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        runs = _Runs(pa.array(items["text"].to_pylist(), pa.string()), min_run)
        order = np.argsort(runs.hashes, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[runs.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        shared = spark.sparkContext.broadcast((items["item_id"].to_pylist(), runs.sizes, runs.hashes[order], runs.text[order], runs.at[order], present))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, sizes, hashes, item_of, item_at, present = shared.value
            for batch in text_slices(batches):
                found = _Runs(batch["text"], min_run)
                maybe = np.flatnonzero(present[found.hashes >> np.uint64(64 - _FILTER_BITS)])
                low, high = (np.searchsorted(hashes, found.hashes[maybe], side) for side in ("left", "right"))
                seed = np.repeat(maybe, high - low)
                other = np.arange(len(seed)) + np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low)
                pair = found.text[seed] * len(names) + item_of[other]
                order = np.argsort(pair, kind="stable")
                rows = []
                for part in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1) if len(order) else []:
                    item = int(item_of[other[part[0]]])
                    covered = sum(t[2] for t in tile(found.at[seed[part]], item_at[other[part]], min_run))
                    if covered >= min_coverage * sizes[item]:
                        rows.append((int(found.text[seed[part[0]]]), names[item], int(sizes[item]), covered, covered / int(sizes[item])))
                columns = list(zip(*rows)) or [()] * 5
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(columns[0], pa.int64())), "item_id": pa.array(columns[1], items.schema.field("item_id").type),
                    "item_words": pa.array(columns[2], pa.int64()), "covered_words": pa.array(columns[3], pa.int64()), "coverage": pa.array(columns[4], pa.float64()),
                })

        return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {keys[0]}, item_id {keys[1]}, item_words long, covered_words long, coverage double")

    return reduce(DataFrame.unionByName, map(scan, range(blocks)))


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with each benchmark item that it holds."""
    docs, benchmark = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark"))
    return find_contamination(docs, benchmark)
