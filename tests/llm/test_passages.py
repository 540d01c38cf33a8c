from __future__ import annotations

import numpy as np

from rulecraft.llm import jobs, passages
from tests.llm.conftest import odd_texts, prose


def shouted(seed: int) -> str:
    """Invented poor text: half of it in capitals."""
    return prose(seed, 80) + "\n" + prose(seed + 1, 150).upper().replace(" ", "!! ")


def test_held_out_labels_are_predicted(spark, mid_dir):
    scores = jobs.labelled_quality(spark, mid_dir).where("held_out")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality is not null")
    right = scores.join(labels, "doc_id").selectExpr("avg(cast(predicted = quality as double))").first()[0]
    assert right > 0.95


def test_the_poor_passage_weighs_most(spark, table):
    docs = table([(k, shouted(k) if k % 2 else prose(k, 230)) for k in range(200)])
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(120)], "doc_id bigint, quality int")
    bags, good, share = passages.labelled_bags(docs, labels, "quality", per_class=50)
    assert len(bags) == 100 and share == 0.5
    found = {r["doc_id"]: r for r in passages.score_documents(docs, passages.fit(bags, good, share)).collect()}
    assert all((found[k]["score"] >= 0.5) == (k % 2 == 0) for k in range(120, 200))
    assert sum(found[k]["stop"] > len(prose(k, 80)) for k in range(121, 200, 2)) > 35


def test_slopes_match_differences():
    draw = np.random.default_rng(1)
    x, starts, y = draw.normal(size=(9, passages.WIDTH)), np.array([0, 4, 5]), np.array([1.0, 0.0, 1.0])
    shapes = {"W": (passages.WIDTH, 3), "b": 3, "V": (3, 3), "U": (3, 3), "w": 3, "c": 3, "c0": 1}
    model = passages.PassageModel({k: draw.normal(size=shape) * 0.3 for k, shape in shapes.items()}, np.zeros(1), np.ones(1))

    def loss() -> float:
        p = model.forward(x, starts)["score"]
        return -float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))

    found = model.forward(x, starts)
    for name, slope in model.slopes(x, starts, found["score"] - y, found).items():
        part = model.parts[name]
        place = tuple(0 for _ in part.shape)
        before = part[place]
        part[place] = before + 1e-5
        up = loss()
        part[place] = before - 1e-5
        assert np.isclose((up - loss()) / 2e-5, slope[place], atol=1e-6)
        part[place] = before


def test_odd_texts_and_labels(spark, table):
    rows = odd_texts()
    docs = table(rows)
    labels = spark.createDataFrame([(None, 1), (1, None), (2, 1), (6, 1), (8, 0), (99, 0)], "doc_id bigint, quality int")
    model = passages.fit(*passages.labelled_bags(docs, labels, "quality", per_class=10))
    found = passages.score_documents(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    of = lambda *ids: {r["score"] for r in found if r["doc_id"] in ids}
    assert len(of(1, 2)) == len(of(4, 5)) == len(of(6, 7)) == 1
    untaught = passages.fit(*passages.labelled_bags(docs, labels.limit(0), "quality", per_class=10))
    assert {round(r["score"], 6) for r in passages.score_documents(docs, untaught).collect()} == {0.5}
    assert passages.score_documents(docs.limit(0), model).isEmpty()
