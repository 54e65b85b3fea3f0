import math

import numpy as np
from pyspark.sql import functions as F

from meterqa.llm import hard_negatives


def _expected(rows, scale, most, anchors):
    """All pairs, scored one by one."""
    usable = [(k, l, [math.floor(scale * x) for x in v]) for k, v, l in rows if None not in (k, v, l) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in usable:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), k, m) for k, m, w in usable if k != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:most]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:most]
            out += [(a, positive, rank, k, -p, -s) for rank, (s, k, _) in enumerate(near, 1)]
    return sorted(out)


def test_equals_scoring_all_pairs(spark, monkeypatch):
    # Small blocks and tiles, so that several of each are used.
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 40)
    draw = np.random.default_rng(1)
    middle = draw.standard_normal((6, 5))
    rows = [(i, [float(np.float32(x)) for x in middle[i % 6] + 0.5 * draw.standard_normal(5)], int(draw.integers(3))) for i in range(400)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(60)]  # many equal vectors
    rows += [(2000, None, 1), (2001, [0.1] * 5, None), (2002, [0.1, None, 0.1, 0.1, 0.1], 1), (2003, [math.nan] * 5, 1), (2004, [math.inf] * 5, 1)]
    rows += [(2005, [0.5, 0.5], 1), (2010, [], 2), (None, [0.1] * 5, 1), (2015, [1e6] * 5, 0), (2016, [1e6] * 5, 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "id long, vec array<float>, kind int, rank string").repartition(7)
    out = hard_negatives.mine_hard_negatives(df, "id", "vec", "kind", F.col("id") % 5 == 0)
    assert out.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = sorted(map(tuple, out.collect()))
    assert found == _expected(rows, 256, 5, {r[0] for r in rows if r[0] is not None and r[0] % 5 == 0})
    assert len(found) > 1000


def test_intervals_hold_the_exact_scores():
    draw = np.random.default_rng(2)
    whole = np.floor(100 * draw.standard_normal((300, 70)))
    bits, alignment, rest = hard_negatives.encode(whole, hard_negatives.rotation(128))
    rows = hard_negatives.Vectors(np.arange(300), np.zeros(300), whole, bits, alignment, rest)
    lower, upper = hard_negatives.score_intervals(rows.part(slice(0, 40)), rows)
    exact = whole[:40] @ whole.T
    assert (lower <= exact).all() and (exact <= upper).all()
    assert (rest / np.linalg.norm(whole, axis=1)).mean() < 0.2


def test_tables_without_anchors(spark):
    df = spark.createDataFrame([(1, [0.5], 1)], "id long, vec array<float>, kind int")
    for rows in (df, df.limit(0)):
        assert hard_negatives.mine_hard_negatives(rows, "id", "vec", "kind", F.col("id") % 5 == 0).count() == 0
