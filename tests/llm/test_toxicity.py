"""Toxicity scores on rows made up for the tests and on held-out documents."""

import numpy as np

from routeflow.llm.jobs import text_toxicity
from routeflow.llm.toxicity import BUCKETS, RANK, ToxicityModel, score_toxicity, train_toxicity
from tests.helpers import tables


def test_gradients_match_small_steps():
    rng = np.random.default_rng(5)
    model = ToxicityModel()
    model.weights, model.vectors = rng.normal(size=BUCKETS), rng.normal(size=(BUCKETS, RANK))
    terms, x = np.array([3, 70, 500, 9000]), rng.random(4)
    by_weight, by_vector = model.gradients(terms, x)
    pairs = sum(model.vectors[a] @ model.vectors[b] * x[i] * x[j]
                for i, a in enumerate(terms) for j, b in enumerate(terms) if i < j)
    assert np.isclose(model.output(terms, x), model.weights[terms] @ x + pairs)
    for i, term in enumerate(terms):
        before = model.output(terms, x)
        model.weights[term] += 1e-4
        assert np.isclose(model.output(terms, x) - before, 1e-4 * by_weight[i])
        for f in range(RANK):
            before = model.output(terms, x)
            model.vectors[term, f] += 1e-4
            assert np.isclose(model.output(terms, x) - before, 1e-4 * by_vector[i, f])
            model.vectors[term, f] -= 1e-4


def test_pairs_count_where_single_words_cannot(spark):
    """Made-up texts, bad only where one of two words stands without the other."""
    filler = ["calm", "river", "stone", "light", "paper", "green"]

    def text(i, a, b):
        words = [filler[i % 6], filler[i // 6 % 6], *["zorp"] * a, *["blick"] * b, filler[i // 36 % 6]]
        return " ".join(words), int(a != b)

    rows = [text(i, i % 2, i // 2 % 2) for i in range(800)]
    frame = spark.createDataFrame(rows, "text string, toxic int").distinct()
    model = train_toxicity(frame)
    told = score_toxicity(frame, model).collect()
    assert sum((r.toxicity_score >= 0.5) == (r.toxic == 1) for r in told) >= 0.95 * len(told)


def test_odd_texts_and_missing_labels(spark):
    rows = [(1, None, 1, "own"), (2, "", 0, "own"), (3, "12 !?", None, "own"), (None, "word " * 50_000, 1, "own"), (1, None, 1, "own")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity_score string")
    scored = score_toxicity(frame, train_toxicity(frame))
    assert scored.columns == frame.columns
    assert [r.toxicity_score for r in scored.collect()] == [0.5] * 5
    assert score_toxicity(frame.limit(0), ToxicityModel()).collect() == []


def test_toxicity_of_held_out_documents(spark):
    told = text_toxicity(spark, tables("sf0.1"))
    assert told.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{tables('sf0.1')}/labels.parquet")
    rows = told.join(labels, "doc_id").where("held_out").collect()
    toxic = [r for r in rows if r.toxic == 1]
    assert sum(r.predicted for r in toxic) >= 0.6 * len(toxic)
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.02 * len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
