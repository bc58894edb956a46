"""Aligned tokens against a walk over the decoded bytes of both token lists."""

import os
import random
from collections import Counter

import pytest

from docketflow.llm import token_alignment

BITS = ["a", "b", " ", "  ", "\n", "é", "'s", "12", "!", "<|endoftext|>", "　", "日本", "\t", "\0", " the", " of", "𝔸", "😀", "👨‍👩‍👧", "\r", "<s>", "<0x41>", "\x85", "ﬁ"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walk(aligner, text):
    """Token counts, groups and links, one token at a time; None where the tokens do not spell the text."""
    a, b = aligner.first.encode(" " + text, add_special_tokens=False).ids, aligner.second.encode(text)
    whole = (" " + text).encode()
    if not text or any(b"".join(t[k] for k in ids) != whole for t, ids in ((aligner.first_bytes, a), (aligner.second_bytes, b))):
        return None
    groups, links, ends, at, held = [], [], [0, 0], [0, 0], ([], [])
    while at[0] < len(a) or at[1] < len(b):
        side = int(ends[0] > ends[1] or at[0] == len(a))
        token = (a, b)[side][at[side]]
        ends[side] += len((aligner.first_bytes, aligner.second_bytes)[side][token])
        held[side].append(token)
        at[side] += 1
        if ends[0] == ends[1]:
            groups.append("|".join(",".join(map(str, h)) for h in held))
            links.append((held[0][-1], held[1][-1]))
            held = ([], [])
    return len(a), len(b), ";".join(groups), Counter(links)


def test_alignments_and_counts(spark, scratch, files):
    aligner, pick = token_alignment.Aligner(*files), random.Random(3)
    texts = ["".join(pick.choices(BITS, k=pick.randint(0, 30))) for _ in range(600)]
    texts += [None, "", " ", "\n\n", "a▁b", "x" * 100_000, "the same words " * 20_000, "the same words"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    token_alignment.alignments(docs, *files).write.parquet(f"{scratch}/aligned")
    aligned = spark.read.parquet(f"{scratch}/aligned")
    want = {k: walk(aligner, t or "") or (0, 0, "", Counter()) for k, t in enumerate(texts)}
    got = {r["doc_id"]: r for r in aligned.collect()}
    for k, (n_a, n_b, groups, links) in want.items():
        row = got[k]
        assert (row["n_a"], row["n_b"], row["groups"]) == (n_a, n_b, groups), repr(texts[k])[:200]
        assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(row["pairs"], row["times"])} == links

    total = sum((x[3] for x in want.values()), Counter())
    best = {}
    for (_, b), n in total.items():
        best[b] = max(n, best.get(b, 0))
    counts = token_alignment.pair_counts(aligned)
    assert {(r["a"], r["b"]): (r["count"], r["best"]) for r in counts.collect()} == {p: (n, n == best[p[1]]) for p, n in total.items()}
    for row in token_alignment.score(aligned, counts).collect():
        links = want[row["doc_id"]][3]
        assert row["n_best"] == sum(n for p, n in links.items() if total[p] == best[p[1]])
        assert row["count_sum"] == sum(n * total[p] for p, n in links.items())
    none = aligned.limit(0)
    assert token_alignment.score(none, token_alignment.pair_counts(none)).isEmpty()
