import hashlib
from collections import Counter

import numpy as np
import pytest

from meterqa.llm import line_dedup
from meterqa.llm.jobs import drop_document_lines

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(texts, least):
    keys = [[line.strip(SPACES).translate(LOWER) for line in (t or "").split("\n")] for t in texts]
    held = Counter(k for doc in keys for k in set(doc) if k)
    out = []
    for t, doc in zip(texts, keys):
        kept = [line for line, k in zip((t or "").split("\n"), doc) if held[k] < least]
        out.append((len(doc), len(doc) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("index_bytes,shard_keys", [(64 << 20, 250_000), (100, 2)])
def test_matches_brute_force(spark, index_bytes, shard_keys):
    texts = [None, "", "\n", "A\nb", "a \n\x0bB\x0c", "É\na\n\n", "é\nA\tx", "b\nb\nb", "c　\nB", "c\nz" * 3000, "c", "a\r"] * 2
    texts += [f"line {i % 7}\nown {i}\nLine {i % 3} " for i in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("n_lines", df_text())
    rows = line_dedup.drop_common_lines(df, "text", 4, index_bytes, shard_keys).orderBy("id").collect()
    assert [(r.n_lines, r.n_dropped, r.text) for r in rows] == brute_force(texts, 4)


def df_text():
    from pyspark.sql import functions as F

    return F.lit("a column of the same name")


def test_index_gives_every_key_its_own_slot():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, (20_000, 2)).astype(np.uint64)
    index = line_dedup.LineIndex(keys, np.arange(20_000) + 1)
    assert sorted(index.slots(keys)) == list(range(20_000))
    assert (index.documents(keys) == np.arange(20_000) + 1).all()
    assert not index.documents(keys + np.uint64(1)).any()


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, text string")
    assert line_dedup.drop_common_lines(df, "text").columns == ["id", "text", "n_lines", "n_dropped"]


def test_whole_table_matches_brute_force(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    want = {
        r.doc_id: (n, gone, hashlib.sha256(text.encode()).hexdigest())
        for r, (n, gone, text) in zip(docs, brute_force([r.text for r in docs], 10))
    }
    assert {r[0]: tuple(r[1:]) for r in drop_document_lines(spark, odd).collect()} == want
