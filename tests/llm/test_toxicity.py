import os
from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from meterqa.llm import toxicity
from meterqa.llm.jobs import score_document_toxicity


def test_held_out_labels(spark, sf001):
    tables = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    scored = score_document_toxicity(spark, tables)
    rows = scored.join(labels, "doc_id").filter("held_out").collect()
    toxic, clean = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    better = sum((t > c) + 0.5 * (t == c) for t in toxic for c in clean)
    assert better / len(toxic) / len(clean) > 0.93
    assert sum(r.predicted for r in rows if r.toxic) > 0.8 * len(toxic)
    assert sum(r.predicted for r in rows if not r.toxic) < 0.02 * len(clean)


def test_odd_rows(spark):
    # Invented words; "vileword" stands for an insult.
    docs = [(i, f"some plain words number {i} " + ("you vileword " if i % 3 == 0 else "")) for i in range(120)]
    docs += [(500, None), (501, ""), (None, "you vileword"), (502, "long " * 40000), (3, "you vileword")]
    labels = [(i, int(i % 3 == 0)) for i in range(120)] + [(7, None), (None, 1), (5, 0)]
    df = spark.createDataFrame([(*d, "x") for d in docs], "id long, body string, score string")
    known = spark.createDataFrame(labels, "id long, toxic int")
    out = toxicity.score_toxicity(df, "id", "body", known, "toxic")
    assert out.columns == ["id", "score"]
    score = {r.id: r.score for r in out.collect()}
    assert len(score) == 124 and all(0 <= s <= 1 for s in score.values())
    assert score[None] > 0.5 > score[500] == score[501]
    assert {r.score for r in toxicity.score_toxicity(df, "id", "body", known.limit(0), "toxic").collect()} == {0.0}
    assert toxicity.score_toxicity(df.limit(0), "id", "body", known, "toxic").count() == 0


def test_stem_weights_count_all_labelled_texts(spark):
    # Invented words; a stem may stand in the toxic texts of one half only, and in harmless ones of both.
    texts = [(i % 2, i // 2 % 2, f"plain words vile{i % 5}word w{i % 37} {'rarething' if i % 11 == 0 else ''} {'vileword' if i % 2 else ''}") for i in range(400)]
    counts = toxicity.count_stems(spark.createDataFrame(texts, "label int, fold int, text string").repartition(6)).persist()
    for folds in ([0], [1], [0, 1]):
        uses, seen = (Counter(), Counter()), Counter()
        for label, fold, text in texts:
            if fold in folds:
                stems = [w[:n] for w in text.split() for n in toxicity.STEM_LENGTHS if len(w) >= n]
                uses[label].update(stems + [""] * len(text.split()))
                seen.update(set(stems) if label else ())
        weights = {s: log(uses[1][s] / uses[1][""] + toxicity.RARE_SHARE) - log(uses[0][s] / uses[0][""] + toxicity.RARE_SHARE) for s in seen if seen[s] >= toxicity.MIN_STEM_TEXTS}
        assert toxicity.weigh_stems(counts, folds) == pytest.approx({s: w for s, w in weights.items() if w >= toxicity.MIN_WEIGHT})


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_few_labels(spark, n):
    df = spark.createDataFrame([(i, f"some words {i}" + " vileword" * (i % 2)) for i in range(20)], "id long, body string")
    for first in range(0, 12, 4):
        labels = spark.range(first, first + n).select("id", (F.col("id") % 2).cast("int").alias("toxic"))
        scores = [r.score for r in toxicity.score_toxicity(df, "id", "body", labels, "toxic").collect()]
        assert len(scores) == 20 and all(0 <= s <= 1 for s in scores)
