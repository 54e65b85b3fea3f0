import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from meterqa.llm import phrases

LONG = 5  # words in a made-up phrase


def brute_force(docs, min_count=30, per_language=2000):
    """The rules, one phrase after the other."""
    by_lang = {}
    for lang, text in docs:
        by_lang.setdefault(lang or "und", []).append(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    out = []
    for lang, texts in by_lang.items():
        f = Counter()
        for piece in (p for t in texts for p in re.split("[.,;:!?\n-\r]", t)):
            words = re.findall("[^ \t]+", piece)
            f.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        hidden = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        scored = []
        for p, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in hidden:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:per_language], 1)]
    return sorted(out)


@pytest.fixture
def made_up_docs():
    draw = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "new", "York", "a.b", "x\x00y", "日本", " "]
    weights = 1 / np.arange(1, len(words) + 1)
    docs = []
    for lang in ("en", "de", None, "en"):
        for _ in range(60):
            text = [str(w) for w in draw.choice(words, 120, p=weights / weights.sum())]
            for i in range(0, 120, 17):
                text[i : i + LONG] = "in the city of light".split()
            docs.append((lang, "".join(w + str(draw.choice([" ", "  ", "\t", ", ", "\n", "\r\n"], p=[0.8, 0.04, 0.04, 0.04, 0.04, 0.04])) for w in text)))
    return docs + [("en", None), ("fr", ""), ("en", "same same " * 30_000), ("es", "one two. " * 30), ("es", "three four. " * 29)]


@pytest.mark.parametrize("at_once", [500_000, 7])
def test_equals_counting_every_phrase(spark, made_up_docs, monkeypatch, at_once):
    # A small tile and small blocks, so that both ways of counting and several passes are used.
    monkeypatch.setattr(phrases, "TILE", 16)
    monkeypatch.setattr(phrases, "PART_PAIRS", 9_000)
    monkeypatch.setattr(phrases, "MAX_SYMBOLS", at_once)
    docs = made_up_docs if at_once > 100 else made_up_docs[-3:] + [(lang, text[:200]) for lang, text in made_up_docs[:240:6] if text]
    df = spark.createDataFrame([(*d, 1, 2) for d in docs], "tongue string, body string, n long, score int").repartition(5)
    out = phrases.mine_phrases(df, "tongue", "body", per_language=40)
    assert out.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found = sorted(map(tuple, out.collect()))
    assert found == brute_force(docs, per_language=40)
    assert len(found) > 3


def test_no_frequent_phrase(spark):
    df = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert phrases.mine_phrases(df, "lang", "text").count() == 0
    assert phrases.mine_phrases(df.limit(0), "lang", "text").count() == 0


def test_ids_follow_frequency(spark, scratch_dir):
    counts = spark.range(300_000).selectExpr("id * 7919 % 300007 as first", "'x' as second", "id % 1000 as n").repartition(9)
    rows = phrases.ranked(counts, f"{scratch_dir}/ranked").orderBy("id").toPandas()
    assert (rows.id == range(300_000)).all() and rows.n.is_monotonic_decreasing
    assert rows["first"].is_unique


def test_many_words_store_no_more_copies_of_the_texts(spark, monkeypatch, scratch_dir):
    texts = spark.createDataFrame([("en", " ".join(f"w{i * k % 97}" for i in range(2_000))) for k in range(1, 9)], "lang string, text string").coalesce(1)
    words = spark.range(97).selectExpr("'en' as lang", "concat('w', id) as word", "99L as n", "id").coalesce(1)

    def stored_bytes(at_once):
        monkeypatch.setattr(phrases, "MAX_SYMBOLS", at_once)
        phrases.encode_words(texts, words, f"{scratch_dir}/{at_once}")
        return sum(f.stat().st_size for f in Path(scratch_dir, str(at_once)).rglob("*.parquet"))

    assert stored_bytes(20) == stored_bytes(500_000)
