import hashlib
import re
from collections import defaultdict

from meterqa.llm import decontamination as dc
from meterqa.llm.jobs import find_benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(texts, items):
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    sizes = {len(w) for w in windows}
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (window := tuple(w[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[window]
        yield len(w), len(hit), sorted(x for x in found if x is not None)


def test_odd_rows_match_brute_force(spark):
    alpha = " ".join(f"w{i}" for i in range(14))
    items = [("a", alpha), ("a", alpha), ("b", "W3 w4, w5-w6 W7"), ("c", "één Twee"), ("d", None), ("e", " . "), (None, "w1 w2"), ("f", "x " * 12)]
    texts = [
        None, "", "...", alpha.upper(), alpha.replace(" ", "\n-"), "w4 w5 w6 w7", "w3 w4 w5 w6 w7", "één twee één TWEE", "Één twee",
        " ".join(f"w{i}" for i in range(1, 9)), alpha + " " + alpha, alpha + " " + alpha, "x " * 9, "x " * 10, "x " * 3000 + "w1 w2",
    ]
    docs = spark.createDataFrame([(i % 9, t, 1) for i, t in enumerate(texts)], "id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item string, body string")
    out = dc.find_contamination(docs, "text", bench, "item", "body").collect()
    got = sorted((r.text or "", r.n_words, r.n_hit, r["items"]) for r in out)
    assert got == sorted((t or "", *w) for t, w in zip(texts, brute_force(texts, items)))
    assert all(r.contaminated == (r.n_hit > 0) for r in out)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "id long, text string")
    none = spark.createDataFrame([], "item string, body string")
    assert [r.n_hit for r in dc.find_contamination(docs, "text", none, "item", "body").collect()] == [0]
    assert dc.find_contamination(docs.limit(0), "text", none, "item", "body").count() == 0


def test_whole_table_matches_brute_force(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    items = [(str(r.item_id), r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    want = {}
    for r, (n, hit, found) in zip(docs, brute_force([r.text for r in docs], items)):
        want[r.doc_id] = (n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
    assert any(w[1] for w in want.values())
    assert {r[0]: tuple(r[1:]) for r in find_benchmark_passages(spark, odd).collect()} == want
