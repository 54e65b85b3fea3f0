import re

import numpy as np
import xxhash

from meterqa.llm import near_duplicates as nd
from meterqa.llm.jobs import group_near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints, keys, max_bits):
    """Smallest key reachable over prints within the distance, by flooding."""
    values = np.array(prints, np.uint64)
    out = [None] * len(keys)
    for i in sorted(range(len(keys)), key=lambda i: keys[i]):
        todo = [i] if out[i] is None else []
        while todo:
            j = todo.pop()
            if out[j] is None:
                out[j] = keys[i]
                todo.extend(k for k in np.flatnonzero(np.bitwise_count(values ^ values[j]) <= max_bits) if out[k] is None)
    return out


def test_whole_table_matches_brute_force(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    prints = [brute_fingerprint(r.text) for r in docs]
    groups = brute_groups(prints, [r.doc_id for r in docs], 4)
    want = {r.doc_id: (f"{p:016x}", g) for r, p, g in zip(docs, prints, groups)}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in group_near_duplicates(spark, odd).collect()} == want


def test_links_join_chains_and_crowds(spark, tmp_path):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 60, dtype=np.uint64)
    crowd = base[0] ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    chain = [base[1]]
    for _ in range(30):
        chain.append(chain[-1] ^ sum((np.uint64(1) << np.uint64(b) for b in rng.choice(64, 4, replace=False)), np.uint64(0)))
    prints = np.unique(np.concatenate([base, crowd, np.array(chain, np.uint64)]))
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "simhash long")
    roots = {r.node: r.root for r in nd.connected_components(nd.near_links(df, 4), str(tmp_path)).collect()}
    signed = [int(p) for p in prints.view(np.int64)]
    assert [roots.get(p, p) for p in signed] == brute_groups(prints, signed, 4)


def test_odd_rows(spark):
    rows = [(3, None), (None, ""), (2, " \n"), (2, " \n"), (5, "one"), (6, "ONE"), (7, "long " * 50000)]
    out = nd.near_duplicate_groups(spark.createDataFrame(rows, "id long, text string"), "text", "id").collect()
    assert sorted((r.id or 0, r.component_id) for r in out) == [(0, 2), (2, 2), (2, 2), (3, 2), (5, 5), (6, 5), (7, 7)]


def test_empty_table(spark):
    assert nd.near_duplicate_groups(spark.createDataFrame([], "id long, text string"), "text", "id").count() == 0
