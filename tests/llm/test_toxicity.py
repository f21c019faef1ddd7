"""The toxicity model on made-up texts with a few telling words."""

import random

from cohortlens.llm import toxicity


def test_held_out_accuracy(spark, no_documents):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioudlnrst", k=5)) for _ in range(400)]
    rows = []
    for i in range(1200):
        text = rng.choices(words, k=rng.randint(20, 200))
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["Nasty,", "vile", "FOUL!"]))
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9998, None), (9999, "")], "doc_id bigint, text string")
    # A third of the toxic documents is not labelled as such.
    labels = spark.createDataFrame([(i, toxic if i % 3 else 0) for i, _, toxic in rows if i < 900] + [(None, 1), (5000, None)], "doc_id bigint, toxic int")
    weights = toxicity.fit(docs, labels)
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score(docs, weights).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 900)
    assert right >= 285
    assert scores[9998] == scores[9999] < 0.5
    assert toxicity.score(no_documents, weights).count() == 0
    none = toxicity.fit(docs, labels.where("toxic = 0"))
    assert toxicity.score(docs, none).where("toxicity != 0").count() == 0


def test_mostly_toxic_texts(spark):
    """The model's share of toxic texts isn't cut to a half. Texts are made up."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioudlnrst", k=5)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=60) + ["vile"] * (i % 5 > 0)), int(i % 5 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, docs)).groupBy("toxic").avg("toxicity").collect()
    means = {r[0]: r[1] for r in scored}
    assert means[1] > 0.75 and means[0] < 0.5


def test_labels_that_are_left_out_change_no_score(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioudlnrst", k=5)) for _ in range(100)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=40) + ["vile"] * (i % 3 == 0))) for i in range(300)], "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    known, flipped = labels.where("doc_id < 250"), labels.selectExpr("doc_id", "IF(doc_id < 250, toxic, 1 - toxic) AS toxic")
    scores = [{r["doc_id"]: r["toxicity"] for r in toxicity.score(docs, toxicity.fit(docs, given.where("doc_id < 250"))).collect()} for given in (known, flipped)]
    assert scores[0] == scores[1]
