"""Which tokens of two tokenizers stand for the same text.

One tokenizer is a byte-level one, the other a SentencePiece model with byte fallback.
Wherever a token of each ends at the same byte, the text is cut, and the two last tokens are linked. The
tokenizers report where their tokens end in characters, which gives coarse cuts. Where
several tokens share a character, or a piece is a single byte, the decoded bytes of
the tokens tell the exact place.

Both tokenizers work on the parts between single spaces independently, and texts repeat
such parts, so each distinct part is aligned once, as long as a task can remember it. Of two linked tokens one ends with the
other's bytes, so the vocabularies bound the number of linked pairs, however large the corpus is:
a token of n bytes has at most n endings. Pair counts can therefore be broadcast.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketflow.llm.arrowtext import sum_by_text, text_slices
from docketflow.session import fresh_dir
from docketflow.sources.tables import table_path

SLICE_BYTES = 6 << 20
ALIGNED_AT_ONCE = 1 << 16
KNOWN_BYTES = 96 << 20  # of aligned parts that a task remembers
# A space between two other characters: neither tokenizer joins what it separates.
_CUT = re.compile(r"(?<=\S) (?=\S)")


_ALIGNED = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.large_string()), ("links", pa.list_(pa.int64()))])


class Aligner:
    """The tokens of both tokenizers for many texts at once, cut into groups that cover the same bytes."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        byte_of = {c: b for b, c in _byte_characters().items()}
        vocabulary = sorted(self.first.get_vocab().items(), key=lambda x: x[1])
        self.first_bytes = [b""] * (vocabulary[-1][1] + 1)
        for token, number in vocabulary:
            self.first_bytes[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode()
            for k, p in enumerate(map(self.second.id_to_piece, range(self.second.vocab_size())))
        ]
        self.known_parts, self.known = pa.array([], pa.large_string()), pa.Table.from_batches([], _ALIGNED)
        self.single_byte = np.array([self.second.is_byte(k) for k in range(self.second.vocab_size())])

    def _ends(self, text: str, ends: np.ndarray, ids: np.ndarray, vocabulary: list[bytes]) -> np.ndarray:
        """The byte at which each token ends, from its last character."""
        if text.isascii():
            byte_at = np.arange(len(text) + 1)
        else:
            code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            byte_at = np.concatenate([[0], np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))])
        exact = byte_at[ends]
        # Tokens within one character: only the last of them ends where the character does.
        inside = np.flatnonzero(exact[:-1] >= exact[1:])
        for k in inside[::-1].tolist():
            exact[k] = exact[k + 1] - len(vocabulary[ids[k + 1]])
        return exact

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers for a space and ``text``, and the byte at which each token ends.

        None if the tokens of either do not spell the text.
        """
        spaced = " " + text
        found = self.first.encode(spaced, add_special_tokens=False)
        a = np.array(found.ids, np.int64)
        spans = self.second.encode(text, return_type="offset_mapping")
        b = np.array(spans["ids"], np.int64)
        whole = spaced.encode()
        if b"".join([self.first_bytes[k] for k in found.ids]) != whole or b"".join([self.second_bytes[k] for k in spans["ids"]]) != whole:
            return None
        a_ends = self._ends(spaced, np.array([end for _, end in found.offsets], np.int64), a, self.first_bytes)
        # A piece that stands for one byte of a character has an empty span before the character, so its end is the next one's.
        b_chars = np.array([end + 1 for _, end in spans["offsets"]], np.int64)
        b_chars += self.single_byte[b] & np.array([start == end for start, end in spans["offsets"]], bool)
        return a, b, a_ends, self._ends(spaced, b_chars, b, self.second_bytes)

    def align_all(self, parts: pa.Array) -> pa.RecordBatch:
        """As ``align_parts``, for different parts of any kind; those of earlier calls are not aligned again."""
        at = pc.fill_null(pc.index_in(parts, value_set=self.known_parts), -1).to_numpy().astype(np.int64)
        new = parts.filter(pa.array(at < 0))
        at[at < 0] = len(self.known_parts) + np.arange(len(new))
        found = pa.concat_tables([self.known, pa.Table.from_batches([self.align_parts(c) for c in _chunks(new.to_pylist())], _ALIGNED)]).combine_chunks()
        if found.nbytes < KNOWN_BYTES:
            self.known_parts, self.known = pa.concat_arrays([self.known_parts, new]), found
        rows = found.take(pa.array(at)).combine_chunks().to_batches()
        return rows[0] if rows else pa.RecordBatch.from_pylist([], _ALIGNED)

    def align_parts(self, parts: list[str]) -> pa.RecordBatch:
        """For each part: token counts, groups as text, linked pairs; ``groups`` is null where tokens do not spell it."""
        joined = " ".join(parts)
        aligned = self.align(joined)
        if aligned is None:
            if len(parts) == 1:
                none = pa.array([0], pa.int64())
                return pa.record_batch({"n_a": none, "n_b": none, "groups": pa.nulls(1, pa.large_string()), "links": pa.array([[]], pa.list_(pa.int64()))})
            half = len(parts) // 2
            halves = [self.align_parts(parts[:half]), self.align_parts(parts[half:])]
            return pa.Table.from_batches(halves).combine_chunks().to_batches()[0]
        a, b, a_ends, b_ends = aligned
        cuts, last_a, last_b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        part_ends = np.cumsum([len(p.encode()) + 1 for p in parts])
        of_part = np.concatenate([[0], np.searchsorted(cuts, part_ends, side="right")]).astype(np.int32)

        def texts(ids: np.ndarray, last: np.ndarray) -> pa.Array:
            groups = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], last + 1]), pa.int32()), pa.array(ids).cast(pa.string()))
            return pc.binary_join(groups, ",")

        groups = pc.binary_join_element_wise(texts(a, last_a), texts(b, last_b), "|")
        counts = [np.diff(np.searchsorted(ends, np.append(0, part_ends), side="right")) for ends in (a_ends, b_ends)]
        return pa.record_batch({
            "n_a": pa.array(counts[0].astype(np.int64)), "n_b": pa.array(counts[1].astype(np.int64)),
            "groups": pc.binary_join(pa.ListArray.from_arrays(of_part, groups), ";").cast(pa.large_string()),
            "links": pa.ListArray.from_arrays(of_part, pa.array(a[last_a] << 32 | b[last_b])),
        })


def _byte_characters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte: itself where it prints, else the next one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(0x100 + k) for k, b in enumerate(others)}


@cache
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def _chunks(parts: list[str]) -> Iterator[list[str]]:
    """The parts in order, about ``ALIGNED_AT_ONCE`` characters at a time.

    A part with white space at an end, as a text may have, would mingle with its neighbours and so stands alone.
    """
    chunk, size = [], 0
    for part in parts:
        alone = part[0].isspace() or part[-1].isspace()
        if chunk and (alone or size >= ALIGNED_AT_ONCE):
            yield chunk
            chunk, size = [], 0
        if alone:
            yield [part]
        else:
            chunk.append(part)
            size += len(part) + 1
    if chunk:
        yield chunk


def alignments(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The aligned tokens of whole texts.

    Returns per row: ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``,
    ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``), and the linked id ``pairs`` (the first id times 2**32
    plus the second) with how many ``times`` each occurs. Null and empty texts, and those that the tokens of either
    tokenizer do not spell, have no tokens and an empty ``groups``. Repeated rows are aligned each.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            lists = [_CUT.split(t) if t else [] for t in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, lists)])
            coded = pa.array([p for parts in lists for p in parts], pa.large_string()).dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False)
            found = aligner.align_all(coded.dictionary)
            # A text with a part that is not spelt has null groups, as joining keeps nulls.
            groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found["groups"].take(coded.indices)), pa.scalar(";", pa.large_string()))
            spelt = groups.is_valid().to_numpy(zero_copy_only=False)
            counts = np.stack([found["n_a"].to_numpy(), found["n_b"].to_numpy(), pc.list_value_length(found["links"]).to_numpy(zero_copy_only=False)], 1)
            totals = sum_by_text(counts[codes], ends) * spelt[:, None]
            links, sizes = found["links"].flatten().to_numpy(), counts[:, 2]
            starts, kept = np.cumsum(sizes) - sizes, [(np.zeros(0, np.int64),) * 2]
            for start, end, whole in zip(ends[:-1].tolist(), ends[1:].tolist(), spelt.tolist()):
                mine = codes[start:end] if whole else codes[:0]
                many = sizes[mine]
                at = np.arange(many.sum()) + np.repeat(starts[mine] - (np.cumsum(many) - many), many)
                kept.append(np.unique(links[at], return_counts=True))
            pairs, times = (np.concatenate(x) for x in zip(*kept))
            lists = pa.array(np.cumsum([len(x) for x, _ in kept]), pa.int32())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], **{n: pa.array(np.ascontiguousarray(c)) for n, c in zip(("n_a", "n_b", "n_groups"), totals.T)},
                "groups": pc.fill_null(groups, "").cast(pa.string()),
                "pairs": pa.ListArray.from_arrays(lists, pa.array(pairs)), "times": pa.ListArray.from_arrays(lists, pa.array(times)),
            })

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each id pair, as ``a``, ``b``, ``count``, and whether no pair of its ``b`` has more (``best``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            pairs, at = np.unique(np.concatenate([pairs, batch["pairs"].flatten().to_numpy()]), return_inverse=True)
            times = np.bincount(at, np.concatenate([times, batch["times"].flatten().to_numpy()]), len(pairs)).astype(np.int64)
        yield pa.record_batch({"pair": pairs, "times": times})

    counts = aligned.select("pairs", "times").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("count"))
    counts = counts.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "count")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def score(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to stored alignments how many links hold a best pair (``n_best``) and the sum of their pairs' counts (``count_sum``)."""
    table = counts.select((F.col("a") * (1 << 32) + F.col("b")).alias("pair"), "count", "best").toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "count", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count, best = shared.value
        for batch in batches:
            at, times = np.searchsorted(pairs, batch["pairs"].flatten().to_numpy()), batch["times"].flatten().to_numpy()
            ends = np.cumsum(pc.list_value_length(batch["pairs"]).to_numpy(zero_copy_only=False))
            sums = [np.concatenate([[0], np.cumsum(x[at] * times)])[np.append(0, ends)] for x in (best.astype(np.int64), count)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *(pa.array(np.diff(s)) for s in sums)], [*batch.schema.names[:-2], "n_best", "count_sum"])

    others = [c for c in aligned.columns if c not in ("pairs", "times")]
    fields = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in others)
    return aligned.select(*others, "pairs", "times").mapInArrow(run, f"{fields}, n_best long, count_sum long")


def align_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents aligned between ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of ``tokenizers``, by default the folder that ``TOKENIZER_DIR`` names."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    found = alignments(spark.read.parquet(table_path(folder, "documents")), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2(F.encode("groups", "UTF-8"), 256))
    stored = fresh_dir(spark, "token-alignments")
    found.select(
        F.col("doc_id").cast("long"), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest.alias("groups_sha256"), "pairs", "times"
    ).write.parquet(stored)
    aligned = spark.read.parquet(stored)
    return score(aligned, pair_counts(aligned))
