"""Packing of tokenised documents into training sequences of a fixed number of tokens.

Documents are tokenised where they lie. Then their pieces are dealt out, so that every
task gets pieces of all lengths however the documents are stored, and packs them best-fit
decreasing. Nearly full sequences are final. The others become items of the next round,
in which the open sequences of a few tasks meet and are packed again, and so on up a
tree. A task passes on a bounded number of open sequences, so that no round grows
with the corpus. Only piece lengths and places move between these tasks, never tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketflow.llm.arrowtext import text_slices, whole_texts
from docketflow.session import cut_lineage
from docketflow.sources.tables import table_path

CAPACITY = 2048
END_OF_DOCUMENT = 0
SLACK = 8
FAN_IN = 16
MAX_OPEN = 256
PIECES_A_TASK = 50_000
ENCODED_AT_ONCE = 1 << 16
SLICE_BYTES = 32 << 20
KNOWN_BYTES = 48 << 20  # of words and ids that a task remembers


@cache
def _tokenizer(path: str) -> tuple[Tokenizer, np.ndarray]:
    """A byte-level tokenizer and the number of bytes that each id stands for."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        sizes[number] = len(token)
    return tokenizer, sizes


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of each range, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class Encoder:
    """Token ids of many texts at once, with each distinct word encoded once.

    A byte-level tokenizer never joins a space to what precedes it when a
    character other than white space follows, so a text can be cut there and its
    parts encoded apart. Texts with other white space after a space, or with a
    mark that might be a special token, are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer, self.sizes = _tokenizer(path)
        self.known = pa.array([], pa.large_string())
        self.known_ids, self.known_counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each has."""
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([*found, np.zeros(0, np.uint32)]), np.array([len(x) for x in found], np.int64)

    def _parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_ids``, for different parts that each follow a space. Those of earlier calls are not encoded again."""
        at = pc.fill_null(pc.index_in(parts, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = parts.filter(pa.array(at < 0))
        ids, counts = self._encode_parts(new)
        at[at < 0] = len(self.known) + np.arange(len(new))
        known, ids, counts = pa.concat_arrays([self.known, new]), np.concatenate([self.known_ids, ids]), np.concatenate([self.known_counts, counts])
        found = ids[_ranges((np.cumsum(counts) - counts)[at], counts[at])], counts[at]
        if known.nbytes + ids.nbytes + counts.nbytes < KNOWN_BYTES:
            self.known, self.known_ids, self.known_counts = known, ids, counts
        return found

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum(pc.binary_length(parts).to_numpy() + 1)
        ids, counts, start = [], [], 0
        while start < len(parts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + ENCODED_AT_ONCE)))
            found, _ = self._ids([" " + " ".join(parts[start:stop].to_pylist())])
            of = np.searchsorted(ends[start:stop] - before, np.cumsum(self.sizes[found]))
            ids.append(found)
            counts.append(np.bincount(of, minlength=stop - start))
            start = stop
        return np.concatenate([*ids, np.zeros(0, np.uint32)]), np.concatenate([*counts, np.zeros(0, np.int64)])

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = whole_texts(column)
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        codes, parts = coded.indices.to_numpy(), coded.dictionary
        sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
        first = np.cumsum(sizes) - sizes
        # Characters beyond ASCII that are white space begin with one of these four bytes.
        clear = pc.match_substring_regex(parts.cast(pa.large_binary()), rb"^[^\x00-\x20\xC2\xE1\xE2\xE3]")
        clear = pc.and_(clear, pc.invert(pc.match_substring(parts, "<|"))).to_numpy(zero_copy_only=False)
        doubtful = np.zeros(len(codes), bool)
        doubtful[:] = ~clear[codes]
        begins = pc.match_substring(parts, "<|").to_numpy(zero_copy_only=False)
        doubtful[first] = begins[codes[first]]
        whole = np.add.reduceat(doubtful, first) > 0 if len(first) else np.zeros(0, bool)

        later = np.ones(len(codes), bool)
        later[first] = False
        later &= np.repeat(~whole, sizes)
        used = np.unique(codes[later])
        opening, at = np.unique(codes[first[~whole]], return_inverse=True)
        groups = [
            self._parts(parts.take(pa.array(used))),
            self._ids(parts.take(pa.array(opening)).to_pylist()),
            self._ids(texts.filter(pa.array(whole)).to_pylist()),
        ]
        ids, counts = (np.concatenate(x) for x in zip(*groups))
        starts = np.cumsum(counts) - counts
        unit = np.zeros(len(codes), np.int64)
        place = np.zeros(len(parts), np.int64)
        place[used] = np.arange(len(used))
        unit[later] = place[codes[later]]
        unit[first[~whole]] = len(used) + at
        unit[first[whole]] = len(used) + len(opening) + np.arange(whole.sum())
        for start, size, alone in zip(first.tolist(), sizes.tolist(), whole.tolist()):
            mine = unit[start : start + (1 if alone else size)]
            yield ids[_ranges(starts[mine], counts[mine])]


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin of each item, its place there, and how full each bin is."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, fill = 0, []  # bit r of rooms: some bin has room for exactly r more
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        above = rooms >> length
        if above:
            room = length + (above & -above).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fill)
            fill.append(0)
        bins[item], places[item] = chosen, fill[chosen]
        fill[chosen] += length
        left = room - length
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins, places, np.array(fill, np.int64)


def _cut(size: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; all but the first have full length."""
    first = (size - 1) % capacity + 1
    return [(0, first), *((at, capacity) for at in range(first, size, capacity))]


def _still_open(fill: np.ndarray, capacity: int) -> np.ndarray:
    """The bins that the next round gets: the emptiest of those not nearly full."""
    order = np.argsort(fill, kind="stable")[:MAX_OPEN]
    chosen = np.zeros(len(fill), bool)
    chosen[order] = fill[order] < capacity - SLACK
    return chosen


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise whole documents and place them in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level tokenizer file that all executors
    can read. A document is its ids and a closing 0, so null and empty texts take
    one token. Only longer documents than a sequence are cut. Returns a row per
    piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and the
    token ``ids`` if asked for. Repeated rows are packed each.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, made = Encoder(tokenizer), TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            owner, rows, kept = [], [], []
            for doc, ids in enumerate(encoder.encode(batch["text"])):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for number, (start, length) in enumerate(_cut(len(ids), capacity)):
                    part = ids[start : start + length]
                    owner.append(doc)
                    rows.append((number, start, length, zlib.crc32(part)))
                    if with_ids:
                        kept.append(part.astype(np.int32))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            by_length = np.argsort(columns[2], kind="stable")  # pieces of neighbouring numbers go to different tasks
            numbers = np.empty(len(rows), np.int64)
            numbers[by_length] = made + np.arange(len(rows))
            made += len(rows)
            found = {"doc_id": batch["doc_id"].take(pa.array(owner, pa.int64())), "piece": columns[0].astype(np.int32)}
            found |= dict(zip(("start", "length", "ids_crc32"), map(np.ascontiguousarray, columns[1:])))
            yield pa.record_batch(found | ({"ids": pa.array(kept, pa.list_(pa.int32()))} if with_ids else {}) | {"bin": numbers})

    fields = f"doc_id {key}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    pieces = cut_lineage(docs.select("doc_id", "text").mapInArrow(run, f"{fields}, bin long"))
    own = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("bin", pa.int64()), ("fill", pa.int64()), ("task", pa.int64())])).sort_by([("task", "ascending"), ("bin", "ascending")])
        tasks, names, lengths = (table[c].to_numpy() for c in ("task", "bin", "fill"))
        for task in np.unique(tasks):
            rows = np.flatnonzero(tasks == task)
            bins, places, fill = best_fit(lengths[rows], capacity)
            first = np.zeros(len(fill), np.int64)
            first[bins[places == 0]] = names[rows][places == 0]  # a merged bin has the name of its first part
            yield pa.record_batch({"bin": names[rows], "into": first[bins], "shift": places, "fill": fill[bins], "open": pa.array(_still_open(fill, capacity)[bins]), "task": tasks[rows]})

    # At first every piece is a bin of its own.
    tasks = max(1, -(-pieces.count() // PIECES_A_TASK))
    first_task = F.pmod(F.xxhash64(F.shiftright("bin", 33)), F.lit(tasks))
    still = pieces.select("bin", F.col("length").alias("fill"), F.pmod(first_task + F.col("bin"), F.lit(tasks)).alias("task"))
    moves = None
    while True:
        merged = cut_lineage(still.repartition("task").mapInArrow(merge, "bin long, into long, shift long, fill long, open boolean, task long"))
        step = merged.where("bin <> into").select("bin", "into", "shift")
        if moves is not None:
            after = step.select(F.col("bin").alias("into"), F.col("into").alias("last"), F.col("shift").alias("more"))
            earlier = moves.join(after, "into", "left").select("bin", F.coalesce("last", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"))
            step = earlier.unionByName(step)
        moves = step
        if tasks == 1:
            break
        tasks = -(-tasks // FAN_IN)
        still = merged.where("open and shift = 0").select("bin", "fill", F.floor(F.col("task") / FAN_IN).alias("task"))
    return pieces.join(moves, "bin", "left").select(*own, F.coalesce("into", "bin").alias("sequence_id"), F.coalesce("shift", F.lit(0)).alias("offset"))


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens, with the tokenizer of ``TOKENIZER_DIR`` unless one is given."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(table_path(folder, "documents")), tokenizer)
