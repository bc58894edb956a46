"""Language, quality and toxicity: held-out accuracy, exact neighbours, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketflow.llm import language_id, quality_neighbours, toxicity_neighbours
from tests.conftest import table_dir

ODD = [(1, None), (1, None), (2, ""), (None, "the 12 --"), (3, "  \n\t "), (4, "word " * 30_000)]


@pytest.mark.parametrize("run, column, label, least", [
    (language_id.predict_languages, "lang_pred", "lang", 0.97),
    (quality_neighbours.score_documents, "predicted", "quality", 0.95),
    (toxicity_neighbours.score_documents, "predicted", "toxic", 0.93),
])
def test_held_out_accuracy(spark, run, column, label, least):
    folder = table_dir("sf0.1")
    found = run(spark, folder)
    table = "documents" if label == "lang" else "labels"
    truth = spark.read.parquet(f"{folder}/{table}.parquet").select("doc_id", label)
    rows = found.where("held_out").join(truth, "doc_id").select(column, label).collect()
    assert len(rows) > 100 and np.mean([a == b for a, b in rows]) >= least
    assert found.where("score is null or score < 0 or score > 1").isEmpty()


def test_toxic_texts_are_found_in_every_language(spark):
    folder = table_dir("sf0.1")
    labels, docs = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("labels", "documents"))
    toxic = labels.where("toxic = 1").select("doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    found = toxicity_neighbours.score_documents(spark, folder).where("held_out").join(toxic, "doc_id")
    recall = {r["lang"]: r["recall"] for r in found.groupBy("lang").agg(F.avg("predicted").alias("recall")).collect()}
    assert len(recall) == 4 and min(recall.values()) >= 0.5, recall


def test_kneser_ney_shares_sum_to_one():
    keys, _ = language_id.word_ngrams(language_id.pa.array(["banana", "bandana", "nab"]))
    grams, counts = np.unique(keys, return_counts=True)
    letters = sorted({int(k) & 0xFFFF for k in grams})
    model = language_id.KneserNey(grams, counts, alphabet=len(letters))
    for context in (grams[0] >> np.uint64(16), np.uint64(0), np.uint64(ord("z"))):
        following = np.array([(int(context) << 16 | x) & (2**64 - 1) for x in letters], np.uint64)
        assert np.exp2(-model.losses(following)).sum() == pytest.approx(1)


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame([(10, "the cat and the dog", "en"), (11, "der Hund und die Katze", "de"), (12, "x", None)], "doc_id long, text string, lang string")
    models = language_id.train(docs)
    found = language_id.identify(spark.createDataFrame(ODD + [(5, "und der Hund")], "doc_id long, text string"), models, ["doc_id"]).collect()
    assert len(found) == 7
    assert {r["best_lang"] for r in found if r["doc_id"] in (1, 2, 3)} == {"und"}
    assert [r["best_lang"] for r in found if r["doc_id"] == 5] == ["de"]
    assert {r["best_lang"] for r in language_id.identify(docs, language_id.train(docs.limit(0)), ["doc_id"]).collect()} == {"und"}


def test_blocks_of_models_give_the_same_languages_as_whole_ones(spark):
    docs = spark.read.parquet(table_dir("sf0.001") + "/documents.parquet").select("doc_id", "text", "lang", F.lit("x").alias("score"))
    docs = docs.unionByName(spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("doc_id", "text", "null lang", "'x' score"))
    whole, parted = language_id.train(docs), language_id.train(docs, block_ngrams=3000)
    assert len(whole.blocks) == 1 and len(parted.blocks) > 3
    rows = [
        sorted(((str(r["doc_id"]), r["best_lang"], round(r["score"], 6), round(r["cross_entropy"] or 0, 6), r["rejected"]) for r in language_id.identify(docs, m, ["doc_id", "score"]).collect()))
        for m in (whole, parted)
    ]
    assert len(rows[0]) == docs.count() and [r[:4] for r in rows[0]] == [r[:4] for r in rows[1]]
    assert np.mean([a[4] == b[4] for a, b in zip(*rows)]) > 0.99  # a text on its language's limit may fall on either side


def test_rare_languages_reject_texts_too(spark):
    common = spark.range(400_000).select(F.concat(F.lit("the cat "), "id").alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([("der Hund", "de"), ("el perro", "es"), ("le chien", "fr")], "text string, lang string")
    models = language_id.train(common.unionByName(rare))
    assert models.languages == ["de", "en", "es", "fr"] and np.isfinite(models.limits).all()


@pytest.mark.parametrize("module, label", [(quality_neighbours, "quality"), (toxicity_neighbours, "toxic")])
def test_scores_of_odd_rows_and_empty_tables(spark, module, label):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(2, 1), (4, 0), (4, 0), (9, 1), (1, None), (None, 1)], f"doc_id long, {label} int")
    for known in (labels, labels.limit(0)):
        model = module.train(docs, known)
        assert module.score(docs, model).where("score between 0 and 1").count() == len(ODD)
        assert module.score(docs.limit(0), model).isEmpty()
    assert module.score(docs, module.train(docs.limit(0), labels)).count() == len(ODD)


def test_block_max_index_finds_the_nearest():
    random = np.random.default_rng(3)
    dense = random.random((500, 40)) * (random.random((500, 40)) < 0.1)
    dense[100:140] = dense[:40]  # ties
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    rows, columns = np.nonzero(dense)
    index = toxicity_neighbours.BlockMaxIndex(40, rows, columns, dense[rows, columns], len(dense))
    for query in dense[:50]:
        terms = np.flatnonzero(query)
        found, cosines = index.nearest(terms, query[terms], 15)
        truth = dense @ query
        expected = np.lexsort((np.arange(500), -np.round(truth, 12)))[:15]
        expected = expected[truth[expected] > 0]
        assert found.tolist() == expected.tolist() and np.allclose(cosines, truth[expected])
