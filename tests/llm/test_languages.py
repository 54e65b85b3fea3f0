import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterqa.llm import languages
from meterqa.llm.jobs import predict_document_languages


def test_held_out_documents(spark, sf001):
    tables = os.path.join(os.path.dirname(sf001), "sf0.1")
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = predict_document_languages(spark, tables).join(known, "doc_id").filter("held_out").collect()
    assert len(rows) > 3000
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.99
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 5, 6, 20, 70])
def test_codewords_lie_apart(n):
    code = languages.codewords(n)
    assert code.shape[0] == n
    assert len({tuple(c * c[0]) for c in code.T}) == code.shape[1]
    apart = [int((code[i] != code[j]).sum()) for i in range(n) for j in range(i)]
    assert not apart or min(apart) >= (code.shape[1] + 1) // 2


WORDS = {"aa": "katu mirola senpo dakti", "bb": "xyvv quuzz wrrgh zzyxx", "cc": "été où çà élève", "dd": "привет мир снова день"}  # invented languages


def test_odd_rows(spark):
    draw = np.random.default_rng(5)
    rows = [(i, " ".join(draw.choice(WORDS[lang].split(), 8)), lang) for i, lang in enumerate(list(WORDS) * 30)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 34 ½ -- !", "cc"), (903, "katu " * 300_000, None), (904, "Привет", None), (0, rows[0][1], "aa"), (None, "xyvv wrrgh", None)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "id long, body string, tongue string, score string")
    out = languages.identify_languages(df, "body", "tongue", F.lit(True))
    assert out.columns == ["id", "tongue", "lang_pred", "score", "ambiguous"]
    found = out.collect()
    assert len(found) == len(rows) + len(odd)
    assert all(r.lang_pred == r.tongue and not r.ambiguous for r in found if r.id is not None and r.id < 900)
    pred = {r.id: (r.lang_pred, r.score > 0) for r in found}
    assert [pred[i] for i in (900, 901, 902, 903, None)] == [("und", False)] * 3 + [("aa", True), ("bb", True)]


def test_little_to_learn_from(spark):
    df = spark.createDataFrame([(1, "katu mirola", "aa"), (2, "wrrgh", None), (3, None, "bb")], "id long, body string, tongue string")
    one = languages.identify_languages(df, "body", "tongue", F.lit(True)).collect()
    assert [(r.lang_pred, r.score) for r in sorted(one, key=lambda r: r.id)] == [("aa", 1.0), ("aa", 1.0), ("und", 0.0)]
    assert {r.lang_pred for r in languages.identify_languages(df, "body", "tongue", F.lit(False)).collect()} == {"und"}
    assert languages.identify_languages(df.limit(0), "body", "tongue", F.lit(True)).count() == 0
