"""The learned quality score on held-out texts and odd rows. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import quality_classifier
from panelcast.llm.quality_classifier import Words


def test_words_are_runs_of_letters_or_signs():
    texts = ["Ab, cd", "", "cd  ,Ab!!", "été x" * 3]
    found = [[], [], [], []]
    for hashes, rows in Words().chunks([t.encode() for t in texts]):
        for row, h in zip(rows, hashes.tolist()):
            found[row].append(h)
    ab, comma, cd = found[0]
    assert found[1] == [] and found[2][:3] == [cd, comma, ab] and len(set(found[2])) == 4 and len(found[3]) == 4


def test_long_texts_are_cut_and_read_whole(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(quality_classifier.SLOTS, quality_classifier.DIMENSIONS)).astype(np.float32)
    texts = [b"some words here " * 500, b"", b"one two"]
    whole = quality_classifier.pool_texts(texts, vectors, Words())
    monkeypatch.setattr(quality_classifier, "CHUNK", 1600)
    cut = quality_classifier.pool_texts(texts, vectors, Words())
    half = quality_classifier.DIMENSIONS
    assert np.allclose(whole[:, :half], cut[:, :half], atol=1e-4) and not whole[1].any()


@pytest.fixture(scope="module")
def labelled(spark):
    """Good texts are sentences over a vocabulary; bad ones repeat words or are full of signs."""
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdeilnorst", k=pick.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(1500):
        text = pick.choices(words, [1 / (j + 3) for j in range(len(words))], k=pick.randint(20, 120))
        kind = pick.choice(["good", "good", "repeats", "signs"])
        if kind == "repeats":
            text = [w for w in text[:12] for _ in range(6)]
        if kind == "signs":
            text = [w + pick.choice(["###", "$$", "!!"]) for w in text]
        rows.append((i, " ".join(text), int(kind == "good")))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4).cache()


def test_scores_of_held_out_texts_are_accurate_and_calibrated(labelled):
    held_out = F.col("doc_id") % 3 == 0
    # Labels of held-out texts are turned round: learning from them would show.
    labels = labelled.select("doc_id", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality")).alias("quality"))
    scored = quality_classifier.score_quality(labelled.drop("quality"), labels, held_out).join(labelled, "doc_id").where("held_out").toPandas()
    assert ((scored.score > 0.5) == (scored.quality == 1)).mean() > 0.97
    assert abs(scored.score.mean() - scored.quality.mean()) < 0.03


def test_odd_rows_and_missing_labels(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (1, 0), (3, None), (None, 1), (6, 0)], "doc_id long, quality int")
    rows = quality_classifier.score_quality(odd_documents, labels, F.lit(False)).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    unlabelled = quality_classifier.score_quality(odd_documents, labels.limit(0), F.lit(False)).collect()
    assert {r["score"] for r in unlabelled} == {0.5}
    assert quality_classifier.score_quality(odd_documents.limit(0), labels, F.lit(False)).collect() == []
