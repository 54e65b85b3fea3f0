import hashlib
import random
import re

from meterqa.llm import personal_data as pd
from meterqa.llm.jobs import find_document_personal_data

# The strict forms and their checks, stated plainly.
STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def brute_force(text):
    spans = []
    for kind, pattern in STRICT.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m.group().split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]()
            if good:
                spans.append((kind, m.start(), m.end()))
    return spans


def strict_spans(row):
    return [(pd.KINDS[s.kind], s.start, s.end) for s in row.spans if s.strict]


def test_random_texts_match_the_strict_forms(spark):
    # Invented snippets, glued together at random.
    parts = ["a.b@c.de", "x@y", "@", ".", "_", " (at) ", "mail.com", "1.2.3.4", "300.1.1.1", "0004.5", "4111 1111 1111 1111", "4111-1111", "+1 (555) 010-9999",
             "555-010-9999", "+", "-", " ", "(", "7", "é", "😀", "%", "a", "\n", "+49 30 1234567", "00"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for row in pd.find_personal_data(df, "text").collect():
        assert strict_spans(row) == brute_force(texts[row.id]), texts[row.id]


def test_odd_rows(spark):
    # Invented addresses; the long text repeats one.
    long = "😀 a@b.cd " * 3000
    rows = [(1, None, "x"), (1, "", "x"), (None, "a@b.cd", "x"), (3, long, "x"), (4, "9" * 50000, "x"), (5, "a" * 50000 + "@", "x")]
    out = pd.find_personal_data(spark.createDataFrame(rows, "id long, text string, spans string"), "text").collect()
    assert sorted(len(r.spans) for r in out if r.id == 1) == [0, 0]
    assert {r.id: strict_spans(r) for r in out if r.id != 1} == {None: [("email", 0, 6)], 3: brute_force(long), 4: [], 5: []}


def test_empty_table(spark):
    assert pd.find_personal_data(spark.createDataFrame([], "id long, text string"), "text").count() == 0


def test_votes_find_spelled_out_and_national_forms(spark):
    # Invented contact lines.
    rows = [(0, f"contact me by mail jo{i}@site.com or call +1 (212) 555-01{i:02d} now") for i in range(60)]
    rows += [(1, "please write a mail to ann (at) site.org soon"), (2, "call me: phone 212-555-0147 at noon"), (3, "token 9999x4444 3333 2222 1112y")]
    out = {r.id: [pd.KINDS[s.kind] for s in r.spans] for r in pd.find_personal_data(spark.createDataFrame(rows, "id long, text string"), "text").collect()}
    assert out[1] == ["email"] and out[2] == ["phone"] and out[3] == []


def test_whole_table_matches_the_strict_forms(spark, odd):
    docs = {r.doc_id: brute_force(r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in find_document_personal_data(spark, odd).collect():
        want = docs[r.doc_id]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, *_ in want) for kind in pd.KINDS)
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
        assert set(filter(None, r.spans.split(","))) >= {f"{k}:{a}:{b}" for k, a, b in want}


def test_many_matches_in_one_text(spark):
    # Invented addresses; the places of all must be right across blocks.
    text = "".join(f"user{i}@mail{i % 7}.com, " for i in range(100_000))
    row = pd.find_personal_data(spark.createDataFrame([(1, text)], "id long, text string"), "text").first()
    assert strict_spans(row) == brute_force(text)


def test_planted_data_is_found(spark):
    # Invented people, addresses and numbers, written in usual and in looser ways, among numbers that mean something else.
    rng = random.Random(11)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))

    def card():
        body = "4" + digits(14)
        return next(body + d for d in "0123456789" if luhn(body + d))

    forms = {
        "email": [lambda: f"write to ann{digits(3)}@site.org", lambda: f"my mail is bob{digits(2)} (at) post.de", lambda: f"contact: eve.{digits(2)}[at]web.com"],
        "ip": [lambda: f"login from host 84.{rng.randint(1, 250)}.7.{rng.randint(1, 250)}", lambda: f"the server 192.168.{rng.randint(0, 250)}.9 replied"],
        "card": [lambda: f"paid by card {card()}", lambda: "visa " + " ".join(re.findall("....", card()))],
        "phone": [lambda: f"call +49 30 {digits(7)}", lambda: f"phone (212) 555-{digits(4)}", lambda: f"my tel: 415-555-{digits(4)}"],
    }
    other = [lambda: f"order {digits(6)} of version 2.{digits(1)}", lambda: f"token {digits(8)}", lambda: "plain words and no numbers", lambda: f"in {digits(4)} we met"]
    planted, rows = {}, []
    for i in range(1200):
        text = f"{rng.choice(other)()}. "
        kind = rng.choice([*forms, None])
        if kind:
            said = rng.choice(forms[kind])()
            start = re.search(r"ann|bob|eve|84\.|192\.|\b4\d{3}|\+49|\(212|415", said).start()
            planted[i] = (kind, len(text) + start)
            text += said
        rows.append((i, f"{text}. {rng.choice(other)()}" if kind != "email" else f"{text} soon"))
    found = {r.id: [(pd.KINDS[s.kind], s.start) for s in r.spans] for r in pd.find_personal_data(spark.createDataFrame(rows, "id long, text string"), "text").collect()}
    for kind in pd.KINDS:
        mine = [i for i, (k, _) in planted.items() if k == kind]
        assert sum(planted[i] in found[i] for i in mine) >= 0.9 * len(mine), kind
    assert sum(bool(found[i]) for i in found if i not in planted) <= 0.02 * len(found)
