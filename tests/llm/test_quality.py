import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from meterqa.llm import quality
from meterqa.llm.jobs import judge_document_quality


def brute_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab é\n\x0b\x85#|　", max_size=80))
def test_counts_match_brute_force(text):
    assert quality.text_counts(text.encode()) == brute_counts(text)


def test_odd_rows_and_clashing_columns(spark):
    prose = "the quick brown fox jumps over one lazy dog while rain falls on old stone walls"
    rows = [(1, prose, True, "x"), (1, prose, True, "x"), (2, None, None, "y"), (None, "", False, None), (3, "ab " * 50000, False, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean, n_words string")
    out = {(r.doc_id, r.text and r.text[:5]): r for r in quality.judge_quality(df, "text", "good").collect()}
    assert len(out) == 4
    assert out[1, "the q"].kept and out[1, "the q"].n_words == 16
    assert out[2, None].base_failed and out[2, None].n_words == 0 and not out[2, None].kept
    assert out[None, ""].base_failed
    assert out[3, "ab ab"].n_repeat_words == 50000 and out[3, "ab ab"].base_failed


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, good boolean")
    assert quality.judge_quality(df, "text", "good").count() == 0


def test_low_quality_labels_are_rejected_and_good_ones_kept(spark, sf001):
    judged = judge_document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    wrong = judged.filter("not base_failed and ((quality = 1) <> kept)").count()
    assert wrong <= 0.03 * judged.count()
