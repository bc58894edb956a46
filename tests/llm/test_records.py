"""Quality rules, personal data, packing, web archives and the pipeline on small and odd rows."""

import os
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from docketflow.llm import packing, personal_data, quality_rules, web_archive

WORD = r"[^\x20\x09-\x0D]+"
TEXTS = [
    None, "", " ", "a", "a b c", "a b c a b c", "x x x x x", "l\nl\n \n \nm\nl", "#a $b\n<|>", "é é\x1cé ß\x0b\x0c　z",
    "the of and " * 7000, " ".join(f"word{k} the" for k in range(40)), "\n".join(["one the line"] * 30),
]


def counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_rules(spark):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    judged = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    for k, text in enumerate(TEXTS):
        assert tuple(judged[k][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts(text)
    assert judged[0]["failed_rules"][0] == "few_words" and "repeated_phrases" in judged[12]["failed_rules"]
    assert [r["doc_id"] for r in quality_rules.passing(docs).collect()] == [11]
    assert quality_rules.passing(docs).columns == docs.columns
    assert quality_rules.judge(docs.limit(0)).isEmpty()


def test_personal_data_spans_and_masks(spark):
    # Made-up addresses and numbers.
    texts = {
        1: "Mail é a.b+c@ex-1.example.com, or 10.0.0.255 and 10.0.0.256; card 4111 1111-1111 1111, not 4111 1111 1111 1112.",
        2: "+1 (201) 555-0123 and +12 and phone 201-555-0199", 3: None, 4: "", 5: "@@ a@b x@y.z_q@r.s", 6: "9" * 200_000 + "a" * 200_000,
    }
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string").withColumn("spans", F.lit("clash"))
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, personal_data.train(docs)).collect()}
    strict = lambda k: [(s["kind"], texts[k][s["start"] : s["end"]]) for s in found[k]["spans"] if s["strict"]]
    assert strict(1) == [("email", "a.b+c@ex-1.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111")]
    assert strict(2) == [("phone", "+1 (201) 555-0123")]
    assert strict(5) == [("email", "x@y.z"), ("email", "_q@r.s")]
    assert found[1]["masked_text"].startswith("Mail é <EMAIL>, or <IP> and 10.0.0.256; card <CARD>, not")
    assert found[3]["masked_text"] is None and found[4]["masked_text"] == "" and found[6]["masked_text"] == texts[6]
    assert personal_data.find_personal_data(docs.limit(0), personal_data.train(docs.limit(0))).isEmpty()


def test_reliable_labelers_are_told_from_random_ones():
    random = np.random.default_rng(1)
    truth = random.random(4000) < 0.4
    right = lambda share: np.where(random.random(4000) < share, truth, ~truth).astype(int)
    votes = zip(right(0.95), right(0.9), right(0.55), right(0.85))
    model = personal_data.fit(Counter(("phone", tuple(map(int, v))) for v in votes))
    yes = [model.reliability[name][0] for name in personal_data.LABELERS]
    assert yes[0] == pytest.approx(0.95, abs=0.03) and yes[2] == pytest.approx(0.55, abs=0.05)
    assert model.score("phone", (1, 1, 0, 1)) > 0.9 > 0.1 > model.score("phone", (0, 0, 1, 0))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_parts_encode_like_whole_texts(tokenizer):
    random = np.random.default_rng(7)
    bits = ["a", "b", " ", "  ", "\n", " ", "é", "'s", "12", "!", "<|endoftext|>", "　", "日本", "\t", "\0", " the", " of", " "]
    texts = ["".join(random.choice(bits, random.integers(0, 12))) for _ in range(3000)]
    whole = Tokenizer.from_file(tokenizer)
    for text, ids in zip(texts, packing.Encoder(tokenizer).encode(pa.array(texts))):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_packed_ids_make_up_the_documents(spark, tokenizer):
    texts = {1: None, 2: "", 3: "word " * 5000, 4: "a b", 5: "x", **{k: "some text " * (k % 60) for k in range(10, 400)}}
    docs = spark.createDataFrame([*texts.items(), (4, "a b")], "doc_id long, text string").withColumn("piece", F.lit("clash")).repartition(20)
    rows = packing.pack(docs, tokenizer, capacity=64, with_ids=True).collect()
    whole, got = Tokenizer.from_file(tokenizer), {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        got.setdefault(r["doc_id"], []).extend(r["ids"])
        assert len(r["ids"]) == r["length"] <= 64 and (r["piece"] == 0 or r["length"] == 64)
    expected = {k: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for k, t in texts.items()}
    assert got == expected | {4: expected[4] * 2}
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [0, *ends[:-1]] == [at for at, _ in sorted(places)] and ends[-1] <= 64
    assert len(sequences) <= 1.03 * sum(r["length"] for r in rows) / 64 + 1
    assert packing.pack(docs.limit(0), tokenizer).isEmpty()


def test_sequences_are_full_when_documents_are_stored_by_length(spark, tokenizer):
    long, short = "a " * 38, "a " * 10  # 40 and 12 tokens
    docs = spark.range(0, 1200, numPartitions=12).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 400, long).otherwise(short).alias("text"))
    rows = packing.pack(docs, tokenizer, capacity=64).select("length", "sequence_id").collect()
    assert len({r["sequence_id"] for r in rows}) <= 1.03 * sum(r["length"] for r in rows) / 64 + 1


def test_archives_round_trip(spark, scratch):
    page = "<p>" + "text " * 50
    pages = [(k, f"http://x/{k}\n é", page if k % 3 else f"{page}{k}") for k in range(2, 300)]
    pages += [(1, None, None), (400, "u", ""), (401, "u", "short"), (402, "u", "short"), (403, "u", "é\r\n\r\n" * 90_000), (None, "u", page)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    web_archive.write_archives(frame.coalesce(1), f"{scratch}/a")
    rows = {r["record_id"].removeprefix("urn:page:"): r for r in web_archive.read_archives(spark, f"{scratch}/a").collect()}
    assert len(rows) == len(pages) and not any(r["problem"] for r in rows.values())
    for page_id, _, html in pages:
        row = rows[str(page_id)]
        revisit = html == page and page_id not in (2, None)
        assert (row["record_type"], row["refers_to"]) == (("revisit", "urn:page:2") if revisit else ("response", None))
        assert row["payload_bytes"] == len((html or "").encode()) and (revisit or row["payload"] == (html or "").encode())
    web_archive.write_archives(frame.limit(0), f"{scratch}/b")
    assert web_archive.read_archives(spark, f"{scratch}/b").isEmpty()


def test_damaged_records_are_reported(spark, scratch):
    """Records that are cut, too short for their length, or not WARC; made up for the test."""
    good = web_archive._record({"page_id": 1, "url": "u", "payload": b"abc", "digest": "", "refers_to": None}, "2026-01-01T00:00:00Z")
    compress = zstandard.ZstdCompressor().compress
    skipped = struct.pack("<II", 0x184D2A51, 3) + b"xyz"
    os.makedirs(f"{scratch}/a")
    with open(f"{scratch}/a/x.warc.zst", "wb") as out:
        out.write(compress(good) + skipped + compress(good[:-5] + b"\r\n\r\n") + compress(b"nothing") + compress(good)[:-4])
    problems = [r["problem"] for r in web_archive.read_archives(spark, f"{scratch}/a").collect()]
    assert problems == [None, "its length differs from Content-Length", "not a WARC record", "the archive ends inside a frame"]


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    text = lambda seed: " ".join(f"the w{(seed * 7919 + k * k) % 100_003}" for k in range(60))
    rows = [(k, text(k), "en", None, None) for k in range(20)] + [(50, text(3), "en", "s", 1), (51, text(900), None, "s", 1), (52, None, None, None, None), (53, "short", "en", "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, text(900))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(20))
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()} == set(range(20))


def test_pipeline_chooses_rows_not_ids(spark, scratch):
    text = lambda seed: " ".join(f"the w{(seed * 7919 + k * k) % 100_003}" for k in range(60))
    rows = [(1, text(1)), (1, text(1)), (1, text(2)), (None, text(1)), (None, text(3)), (None, text(3)), (7, text(4)), (6, text(4)), (None, text(900)), (6, text(900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, text(900))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    key = lambda row: (row[0] or 0, row[1])
    once = sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()), key=key)
    assert once == sorted([(1, text(1)), (1, text(2)), (None, text(3)), (6, text(4)), (6, text(900))], key=key)
    clean = corpus_pipeline.drop_contaminated_documents(spark, docs, scratch).collect()
    assert sorted(map(tuple, clean), key=key) == sorted(rows[:8], key=key)


def test_pipeline_keeps_columns_named_like_results(spark, scratch):
    text = " ".join(f"the w{k * k}" for k in range(60)) + " a@b.org"
    names = ["doc_id", "text", "row", "document", "spans", "masked_text", "component_id", "fingerprint", "n_words", "_row"]
    docs = spark.createDataFrame([(1, text, *names[2:]), (2, text, *names[2:])], names)
    spark.createDataFrame([(1, "one two three four five six seven")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    assert docs.columns == names and [tuple(r) for r in docs.collect()] == [(1, text.replace("a@b.org", "<EMAIL>"), *names[2:])]


def test_strict_spans_equal_plain_patterns():
    digits = lambda s: re.sub("[^0-9]", "", s)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and personal_data.passes_luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    random = np.random.default_rng(4)
    seen = Counter()
    for alphabet in ("a@.-", "12.", "0011223 -", "++1122334455 (.", "a1@.+ -2é"):
        for size in random.integers(0, 60, 2000):
            text = "".join(random.choice(list(alphabet), size))
            want = [(kind, *m.span()) for kind, (pattern, check) in plain.items() for m in re.finditer(pattern, text) if check(m[0])]
            assert personal_data.strict_spans(text) == want, text
            seen.update(k for k, *_ in want)
    assert min(seen[k] for k in plain) > 50


def test_proposed_spans_touch_no_strict_ones():
    # Made-up numbers and addresses.
    parts = ["212-555-0142", "+1 212-555-0142", "4000 0000 0000 0002", "4000 0000 0000 0000", "ann (at) mail.org", "ann@mail.org", "Dr Maria", "1.2.3.4", ",", "x"]
    random = np.random.default_rng(5)
    for size in [*random.integers(1, 12, 300), 100_000]:
        text = " ".join(random.choice(parts, size))
        strict = personal_data.strict_spans(text)
        loose = list(personal_data._proposed_spans(text, strict))
        if size < 12:
            every = list(personal_data._proposed_spans(text, []))
            assert loose == [x for x in every if all(x[2] <= s or e <= x[1] for _, s, e in strict)]
    assert len(loose) > 10_000
