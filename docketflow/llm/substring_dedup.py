"""Removal of passages that an earlier document, or the same one, already holds.

A passage is repeated if ``length`` consecutive words also start earlier in the
corpus. Hashing every such window into one shuffle would cost several times the
corpus, so a count-min sketch goes first: each task counts into a sketch of its
own, the sketches are merged, and only windows whose estimated count reaches two
are shuffled and grouped exactly. The sketch never underestimates, so no repeat
is lost; too small a sketch only lets more windows through.

A window is counted by its anchor, the lowest-hashed run of ``ANCHOR_WORDS``
words inside it. Neighbouring windows mostly share an anchor, which leaves about
one count for seven words, and equal windows have equal anchors at different
places, so an anchor is counted at least as often as any window that it stands for.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm.arrowtext import Words, hash_words, mix, rolling_hash, split_words, text_slices
from docketflow.session import arrow_batches, fresh_dir
from docketflow.sources.tables import table_path

ANCHOR_WORDS = 8
BLOCK_BITS = 6  # the sketch is merged in 2**6 blocks of cells a row, whatever its size
MIN_SKETCH_BITS = 16
SLICE_BYTES = 1 << 20  # a slice takes about 20 times its size in memory
BATCH_BYTES = 4 << 20  # of texts on their way from Spark to Python
# 16 MB tell documents with repeats from others; where too many have some, all are shuffled.
HOLDER_BITS = 27
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Lowest or highest of each run of ``width`` values, by doubling the run."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class Windows:
    """The windows of some texts: where they start, their hashes and their anchors."""

    def __init__(self, words: Words, length: int):
        # Shorter windows than an anchor are their own anchors.
        run = min(ANCHOR_WORDS, length)
        text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
        inside = text[: max(0, len(text) - length + 1)] == text[length - 1 :]
        self.hashed = hash_words(words.vocabulary)[words.codes]
        anchors = rolling_hash(self.hashed[:, 0], run, _BASES[0])
        least = _extreme(anchors, length - run + 1, np.minimum) if len(inside) else anchors[:0]
        self.at = np.flatnonzero(inside)
        self.text = text[self.at]
        self.anchors = least[self.at]
        # An anchor counts at each place where it is the lowest of some window. Ties count each.
        reach = np.zeros(len(anchors) + length - run, np.uint64)
        reach[length - run :][self.at] = self.anchors
        self.counted = anchors[(_extreme(reach, length - run + 1, np.maximum) == anchors) & (anchors > 0)] if len(inside) else anchors[:0]
        self.length = length

    def hashes(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the chosen windows."""
        return tuple(rolling_hash(self.hashed[:, k], self.length, _BASES[k])[self.at[chosen]] for k in (0, 1))


def _held_before(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether the same text has an earlier window with the same hash; windows are in order."""
    own = mix(hashes + text.astype(np.uint64) * np.uint64(_BASES[1]))
    ordered = np.sort(own)
    marks = np.zeros(1 << 20, bool)  # few windows are repeated, so only those that may be are put in order
    marks[ordered[1:][ordered[1:] == ordered[:-1]] >> np.uint64(44)] = True
    maybe = np.flatnonzero(marks[own >> np.uint64(44)])
    order = maybe[np.argsort(own[maybe], kind="stable")]
    again = np.zeros(len(own), bool)
    again[order[1:]] = own[order[1:]] == own[order[:-1]]
    return again


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each anchor in one row of the sketch."""
    return mix(anchors ^ np.uint64(_BASES[row])) >> np.uint64(64 - bits)


def repeated_anchors(docs: DataFrame, length: int, bits: int) -> np.ndarray:
    """For each of two sketch rows of ``2**bits`` cells, a bit for every cell that counted two or more."""
    size = bits - BLOCK_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            counted = Windows(split_words(batch["text"]), length).counted
            for row in (0, 1):
                cells = np.sort(_cells(counted, row, bits))
                if len(cells) > 2:  # a third count tells nothing more
                    cells = cells[np.append([True, True], cells[2:] != cells[:-2])]
                blocks, starts = np.unique(cells >> np.uint64(size), return_index=True)
                low = np.split((cells & np.uint64((1 << size) - 1)).astype(np.uint32), starts[1:]) if len(blocks) else []
                yield pa.record_batch({
                    "block": pa.array(blocks.astype(np.int64) * 2 + row),
                    "cells": pa.array([x.tobytes() for x in low], pa.binary()),
                })

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (pair for batch in batches for pair in zip(batch["block"].to_pylist(), batch["cells"].to_pylist()))
        for block, parts in groupby(rows, lambda pair: pair[0]):
            once, twice = np.zeros(1 << size, bool), np.zeros(1 << size, bool)
            for _, cells in parts:
                cells = np.frombuffer(cells, np.uint32)
                twice[cells[once[cells]]] = True
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                once[cells] = True
            yield pa.record_batch({"block": pa.array([block], pa.int64()), "cells": pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())})

    schema = "block long, cells binary"
    merged = docs.select("text").mapInArrow(count, schema).repartition("block").sortWithinPartitions("block").mapInArrow(merge, schema).toArrow()
    found = np.zeros((2, 1 << BLOCK_BITS, (1 << size) // 8), np.uint8)
    for block, cells in zip(merged["block"].to_pylist(), merged["cells"].to_pylist()):
        found[block % 2, block // 2] = np.frombuffer(cells, np.uint8)
    return found.reshape(2, -1)


def repeated_runs(docs: DataFrame, length: int, max_sketch_bits: int) -> DataFrame:
    """Where windows start that an earlier document holds.

    Starts in a row are one run: ``firsts`` and ``lasts`` of a ``doc_id`` hold the word
    places of the first and the last window of each run.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max_sketch_bits, max(MIN_SKETCH_BITS, math.ceil(math.log2(size / 8 + 1))))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, length, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = sketch.value
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            words = split_words(batch["text"])
            windows = Windows(words, length)
            chosen = np.ones(len(windows.at), bool)
            for row in (0, 1):
                cells = _cells(windows.anchors, row, bits)
                chosen &= (repeated[row][cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
            first, second = windows.hashes(chosen)
            text, at = windows.text[chosen], windows.at[chosen]
            # What a text repeats of itself is found where its words are removed.
            new = ~_held_before(first, text)
            first, second, text, at = first[new], second[new], text[new], at[new]
            yield pa.record_batch({
                "hash": first.view(np.int64), "more": second.astype(np.uint32).view(np.int32),
                "doc_id": batch["doc_id"].take(pa.array(text)), "start": (at - words.offsets[text]).astype(np.int32),
            })

    key = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(suspects, f"hash long, more int, doc_id {key}, start int")
    first = (
        found.groupBy("hash", "more").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select(F.col("hash").alias("first_hash"), F.col("more").alias("first_more"), "first_id")
    )
    # Only the first hash is a join key: both sides are then shuffled for the join, so that
    # adaptive execution can split a passage that a large share of the documents hold.
    same = (F.col("hash") == F.col("first_hash")) & (F.col("more") - F.col("first_more") == 0)
    later = found.join(first, same).where("doc_id > first_id")
    starts = later.groupBy("doc_id").agg(F.array_sort(F.collect_set("start")).alias("starts"))
    return starts.select(
        "doc_id",
        F.filter("starts", lambda x, i: F.coalesce(F.get("starts", i - 1) < x - 1, F.lit(True))).alias("firsts"),
        F.filter("starts", lambda x, i: F.coalesce(F.get("starts", i + 1) > x + 1, F.lit(True))).alias("lasts"),
    )


def _slot(bits: int) -> Column:
    """The bit, from 1 to ``2**bits``, that stands for a document in a bitmap."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << bits)) + 1


def _bitmap(documents: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``2**bits / 8`` bytes with the slot of each document set."""
    slot = _slot(bits)
    parts = documents.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow()
    found = np.zeros((max(1, (1 << bits) >> 15), 1 << 12), np.uint8)
    for part, marks in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        found[part - 1] = np.frombuffer(marks, np.uint8)
    return found.reshape(-1)


def remove_repeats(docs: DataFrame, length: int = 20, max_sketch_bits: int = 29) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    document; windows are judged on the input. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text``, the other words joined by one space. Null and
    empty texts have no words and an empty ``kept_text``. Rows with equal ``doc_id``
    are taken for copies of one document and share their removals; rows without a
    ``doc_id`` count among themselves only by what each repeats of itself.
    The two sketch rows together take at most ``2**max_sketch_bits / 4`` bytes.
    The words are removed when the result is read; do so inside ``arrow_batches``
    where executors have little memory.
    """
    docs = docs.select("doc_id", "text")
    table = fresh_dir(docs.sparkSession, "repeated-passages")
    with arrow_batches(docs.sparkSession, BATCH_BYTES):
        repeated_runs(docs, length, max_sketch_bits).where("doc_id is not null").write.parquet(table)
    runs = docs.sparkSession.read.parquet(table)

    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            words = split_words(batch["text"])
            firsts, lasts = batch["firsts"], batch["lasts"]
            text = np.repeat(np.arange(len(firsts)), pc.fill_null(pc.list_value_length(firsts), 0).to_numpy(zero_copy_only=False))
            change = np.zeros(len(words.codes) + length + 1, np.int32)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
            windows = np.flatnonzero(owner[: max(0, len(owner) - length + 1)] == owner[length - 1 :])
            hashes = rolling_hash(hash_words(words.vocabulary)[words.codes, 0], length, _BASES[0])[windows]
            own = windows[_held_before(hashes, owner[windows])]
            first, last = (np.append(own, words.offsets[text] + x.flatten().to_numpy(zero_copy_only=False)) for x in (firsts, lasts))
            np.add.at(change, first, 1)
            np.add.at(change, last + length, -1)
            kept = np.cumsum(change[: len(words.codes)]) == 0
            offsets = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.vocabulary.take(pa.array(words.codes[kept])))
            total, left = np.diff(words.offsets), np.diff(offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": total, "n_removed": total - left, "kept_text": pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())})

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_words long, n_removed long, kept_text string"
    # Most texts repeat nothing of others. Only those that may are shuffled to meet their runs.
    holders = docs.sparkSession.sparkContext.broadcast(_bitmap(runs, HOLDER_BITS))

    def split(batches: Iterator[pa.RecordBatch], held: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["slot"].to_numpy() - 1
            marked = (holders.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(marked == held))

    def strip_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split(batches, False):
            none = pa.nulls(batch.num_rows, pa.list_(pa.int32()))
            yield from strip([batch.append_column("firsts", none).append_column("lasts", none)])

    slotted = docs.withColumn("slot", _slot(HOLDER_BITS))
    held = slotted.mapInArrow(lambda batches: split(batches, True), docs.schema)
    return held.join(runs, "doc_id", "left").mapInArrow(strip, schema).unionByName(slotted.mapInArrow(strip_others, schema))


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated 20-word passages removed, as counts and a digest of what stays."""
    table = fresh_dir(spark, "passages-left")
    with arrow_batches(spark, BATCH_BYTES):
        kept = remove_repeats(spark.read.parquet(table_path(folder, "documents")))
        kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256")).write.parquet(table)
    return spark.read.parquet(table)
