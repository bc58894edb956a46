"""Passages, near-duplicates and benchmark passages against brute force."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from docketflow.llm import decontamination, simhash_dedup, substring_dedup
from docketflow.llm.arrowtext import split_words, text_slices

WORD = r"[^\x20\x09-\x0D]+"


def passages_left(rows, length):
    """Plain version: word counts and the kept text of each document."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(WORD, text or "")
        covered = set()
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            covered |= set(range(k, k + length)) if window in seen else set()
            seen.add(window)
        out.append((doc_id, len(words), len(covered), " ".join(w for k, w in enumerate(words) if k not in covered)))
    return out


@pytest.mark.parametrize("length, sketch_bits", [(20, 29), (5, 16), (9, 16)])
def test_repeated_passages(spark, length, sketch_bits):
    pick = random.Random(length)
    passages = [" ".join(pick.choice("abcdefgh") + str(pick.randrange(9)) for _ in range(30)) for _ in range(6)]
    rows = [(k, "\n ".join(pick.choice(passages)[pick.randrange(40) :] for _ in range(pick.randrange(5)))) for k in range(120)]
    rows += [(200, None), (201, ""), (202, "a b " * 3000), (203, "x " * (length - 1)), (204, "a b " * 3000), (205, "\x1cé　ß " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = substring_dedup.remove_repeats(docs.withColumn("starts", F.lit("clash")), length, sketch_bits)
    assert sorted(map(tuple, got.collect())) == passages_left(rows, length)
    assert substring_dedup.remove_repeats(docs.limit(0)).isEmpty()


def test_repeated_passages_across_arrow_batches(spark):
    rows = [(k, " ".join(f"w{(k % 3) * 100 + j}" for j in range(25 + k % 4))) for k in range(40)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        got = sorted(map(tuple, substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == passages_left(rows, 20)


def test_windows_of_many_texts_need_little_memory():
    text = " ".join(f"w{k % 5000}" for k in range(20_000))
    texts = pa.record_batch({"text": [text] * 100})
    tracemalloc.start()
    try:
        for part in text_slices([texts], max_bytes=substring_dedup.SLICE_BYTES):
            substring_dedup.Windows(split_words(part["text"]), 20)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30 << 20


def test_texts_reach_python_in_small_batches(spark, tmp_path, monkeypatch):
    def bounded(batches, max_bytes):
        for batch in batches:
            assert batch.nbytes < 2 * substring_dedup.BATCH_BYTES
            yield from text_slices([batch], max_bytes=max_bytes)

    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(20_000)), lambda x: x * 1000 + F.col("id")))
    spark.range(0, 200, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text")).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(substring_dedup, "text_slices", bounded)
    setting = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    got = substring_dedup.deduplicate_passages(spark, str(tmp_path)).agg(F.count("*"), F.sum("n_words"), F.sum("n_removed")).first()
    assert tuple(got) == (200, 4_000_000, 0)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == setting


def test_rows_without_an_id_keep_their_text(spark):
    text = " ".join(map(str, range(25)))
    got = substring_dedup.remove_repeats(spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")).collect()
    assert [r["n_removed"] for r in got] == [0, 0, 0]


def test_every_close_pair_shares_an_anchor():
    random_values = np.random.default_rng(5).integers(0, 2**63, 300, np.uint64)
    for distance in range(5):
        for value in random_values[:60]:
            flips = np.random.default_rng(int(value % 1000)).choice(64, distance, replace=False)
            other = value ^ np.uint64(sum(1 << int(b) for b in flips))
            keys = [set(simhash_dedup.anchors(np.array([x], np.uint64))[1].tolist()) for x in (value, other)]
            assert keys[0] & keys[1]


@pytest.mark.parametrize("bucket_rows", [20_000, 4])
def test_near_duplicate_groups(spark, bucket_rows):
    pick = random.Random(1)
    base = [pick.choice("abcdefghij") * pick.randrange(1, 4) for _ in range(300)]
    rows = [(k, " ".join(base[:-1] + [str(k % 30)])) for k in range(60)]
    rows += [(100 + k, " ".join(pick.choice("klmnopqrst") * pick.randrange(1, 9) for _ in range(40))) for k in range(40)]
    rows += [(300, None), (301, ""), (302, " "), (303, "One"), (304, "one"), (304, "one"), (305, "é É"), (306, "x y " * 20_000)]
    got = simhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), bucket_rows).collect()
    assert len(got) == len(rows)
    values = [int(r["fingerprint"], 16) for r in got]
    group = {r["doc_id"]: r["doc_id"] for r in got}
    changed = True
    while changed:
        changed = False
        for a, x in zip(got, values):
            for b, y in zip(got, values):
                least = min(group[a["doc_id"]], group[b["doc_id"]])
                if (x ^ y).bit_count() <= 4 and (group[a["doc_id"]], group[b["doc_id"]]) != (least, least):
                    group[a["doc_id"]] = group[b["doc_id"]] = least
                    changed = True
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert group[302] == group[301] == 300 and group[304] == 303
    assert simhash_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_tiles_are_longest_first_and_never_overlap():
    document, item = list("abcdefgXabcYcdefgh"), list("abcdefgh")
    seeds = [(i, j) for i in range(len(document) - 1) for j in range(len(item) - 1) if document[i : i + 2] == item[j : j + 2]]
    tiles = decontamination.tile(*map(np.array, zip(*seeds)), 2)
    assert tiles == [(0, 0, 7)]
    swapped = list("efghZabcd")
    seeds = [(i, j) for i in range(len(swapped) - 1) for j in range(len(item) - 1) if swapped[i : i + 2] == item[j : j + 2]]
    assert sorted(decontamination.tile(*map(np.array, zip(*seeds)), 2)) == [(0, 4, 4), (5, 0, 4)]


def test_contamination_survives_reordering_and_case(spark):
    item = [f"word{k}" for k in range(30)]
    clean = " ".join(f"other{k}" for k in range(400))
    docs = [
        (1, clean), (2, f"{clean} {' '.join(item)}"), (3, " ".join(item[15:] + ["and"] + item[:15]).upper()), (4, ", ".join(item[:20])),
        (5, " ".join(item[:10])), (6, None), (7, ""), (8, " ".join(w for pair in zip(item, clean.split()) for w in pair)), (2, f"{clean} {' '.join(item)}"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame([(70, " ".join(item)), (71, None), (72, "too short"), (73, "")], "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark)
    assert sorted((r["doc_id"], r["item_id"], round(r["coverage"], 2)) for r in found.collect()) == [(2, 70, 1.0), (2, 70, 1.0), (3, 70, 1.0), (4, 70, 0.67)]
    assert decontamination.find_contamination(docs, benchmark.limit(0)).isEmpty()
    assert decontamination.find_contamination(docs.limit(0), benchmark).isEmpty()


def test_digest_of_kept_text(spark, scratch):
    spark.createDataFrame([(1, " a \n b "), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r["kept_sha256"] for r in substring_dedup.deduplicate_passages(spark, scratch).collect()}
    assert got == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_fingerprints_equal_those_of_counted_bits(spark):
    random = np.random.default_rng(8)
    texts = [None, "", " \n", "One", "one\x1ctwo É", "a " * 3000] + [" ".join(random.choice(["a", "B", "ß", "cd", "É\t", "e"], n)) for n in random.integers(1, 40, 200)]

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"

    found = simhash_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {k: fingerprint(t) for k, t in enumerate(texts)}
