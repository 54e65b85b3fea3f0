"""Phrases whose words go together: mined by counting runs of ranked ids, length by length.

Frequent words get ids in order of frequency, each language its own. Texts
become runs of ids, stored once, cut at punctuation and at rarer words, which
no frequent phrase can hold. A pair of neighbouring ids is a cell of a square
table. Cells of the most frequent ids are counted in a dense tile, addressed
directly; the others as sorted coordinates, which are dealt into parts by their
hash. Phrases of three words, and once more those of four, are coordinates too.
They are counted only where both of their parts of one word less may be
frequent: a sieve of one bit for each hash of a frequent phrase tells. What it
lets through by chance falls out when the counts are added up.

Tasks hold the frequent words as plain Arrow columns, and the sieve of one
length. No step stores the texts or their ids again, however many phrases there are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count as numbers_from

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterqa.jobs.standard import new_run_dir
from meterqa.llm.batches import COUNTED_BYTES, slices, utf8_texts

MIN_COUNT = 30
MAX_WORDS = 4
PER_LANGUAGE = 2_000
# A phrase is dropped if a longer one around it is this frequent, in percent of its own count.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000

# Frequent words that are sent to tasks and looked up at once.
MAX_SYMBOLS = 500_000
# Ids counted in the dense tile.
TILE = 1_024
# Words whose phrases are added up in one part, as sorted coordinates.
PART_PAIRS = 2_000_000
# Bits of the sieve for each frequent phrase, and at most; a fuller sieve lets more rare phrases be counted.
SIEVE_BITS = 16
MAX_SIEVE_BITS = 1 << 30
# Two neighbouring words are one number, of 31 bits each.
ID_BITS = 31
LAST_ID = (1 << ID_BITS) - 1
UNDETERMINED = "und"

_BREAK = b"."
_CUTS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", _BREAK * 9)


def piece_words(text: bytes) -> list[bytes]:
    """Lower-cased words, with a full stop between pieces (no word holds one)."""
    return text.lower().translate(_CUTS).replace(_BREAK, b" . ").split()


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n) of all words of (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, COUNTED_BYTES):
                found: dict[str, Counter] = defaultdict(Counter)
                for lang, text in zip(part.column(0).to_pylist(), utf8_texts(part.column(1))):
                    found[lang].update(piece_words(text))
                langs, words, n = [], [], []
                for lang, uses in found.items():
                    uses.pop(_BREAK, None)
                    langs += [lang] * len(uses)
                    words += uses.keys()
                    n += uses.values()
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())], ["lang", "word", "n"])

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.parquet(folder)


def ranked(counts: DataFrame, folder: str) -> DataFrame:
    """``counts`` with ``id``: 0 for the most frequent row, 1 for the next, and so on."""
    keys = [c for c in counts.columns if c != "n"]
    # The part of the sorted rows, and the place in it; stored, since another run may cut the parts elsewhere.
    placed = counts.orderBy(F.desc("n"), *keys).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, f"{folder}-placed").withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count("*").alias("size")).select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"))
    place = F.col("place") - F.shiftleft("part", 33)
    return stored(placed.join(F.broadcast(parts), "part").select(*counts.columns, (F.col("earlier") + place).alias("id")), folder)


def blocks(table: DataFrame) -> list[DataFrame]:
    """The rows of an id table, ``MAX_SYMBOLS`` at a time."""
    size = table.count()
    if size > LAST_ID:
        raise ValueError(f"{size} frequent words are more than ids of {ID_BITS} bits can name; raise min_count")
    return [table.filter(F.col("id").between(first, first + MAX_SYMBOLS - 1)) for first in range(0, max(size, 1), MAX_SYMBOLS)]


def by_language(words: pa.Table) -> dict[str, tuple[pa.Array, np.ndarray]]:
    """The words of each language, and their ids."""
    found = {}
    for lang in pc.unique(words.column("lang")).to_pylist():
        own = words.filter(pc.equal(words.column("lang"), lang))
        found[lang] = own.column("word").combine_chunks().cast(pa.binary()), own.column("id").to_numpy().astype(np.int32)
    return found


def encode_words(docs: DataFrame, words: DataFrame, folder: str) -> DataFrame:
    """(words): the word ids of each text in order as 4-byte numbers, -1 for breaks, rarer words and the end."""
    sent = [docs.sparkSession.sparkContext.broadcast(by_language(block.toArrow())) for block in blocks(words)]

    def look_up(lang: str, wanted: list[bytes]) -> np.ndarray:
        ids, wanted = np.full(len(wanted), -1, np.int32), pa.array(wanted, pa.binary())
        for block in sent:
            if lang in block.value:
                known, known_ids = block.value[lang]
                place = pc.fill_null(pc.index_in(known, value_set=wanted), -1).to_numpy()
                ids[place[place >= 0]] = known_ids[place >= 0]
        return ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, COUNTED_BYTES):
                # Each distinct word gets a number of its own here, so that it is looked up once.
                numbers: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(numbers_from().__next__))
                langs, rows = part.column(0).to_pylist(), []
                for lang, text in zip(langs, utf8_texts(part.column(1))):
                    rows.append(np.array([*map(numbers[lang].__getitem__, piece_words(text)), numbers[lang][_BREAK]], np.int32))
                ids = {lang: look_up(lang, list(own)) for lang, own in numbers.items()}
                yield pa.RecordBatch.from_arrays([pa.array([ids[lang][row].tobytes() for lang, row in zip(langs, rows)], pa.binary())], ["words"])

    return stored(docs.mapInArrow(run, "words binary"), f"{folder}/words")


def coordinates(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The phrases of ``length`` words at these places, a column each: two words are one number."""
    first = words[at].astype(np.int64)
    rows = [first]
    for k in range(1, length):
        if k % 2:
            rows[-1] = rows[-1] << ID_BITS | words[at + k]
        else:
            rows.append(words[at + k].astype(np.int64))
    return np.stack(rows)


def hashes(phrases: np.ndarray) -> np.ndarray:
    mixed = np.zeros(phrases.shape[1], np.uint64)
    for row in phrases:
        mixed = (mixed ^ row.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def sieve(frequent: DataFrame, length: int) -> np.ndarray:
    """A bit for each hash, modulo the number of bits, that a frequent phrase of ``length`` words has."""
    size = min(max(64, 1 << (SIEVE_BITS * frequent.count()).bit_length()), MAX_SIEVE_BITS)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.stack([c.to_numpy() for c in batch.columns], axis=1).ravel()
            bit = hashes(coordinates(words, np.arange(0, len(words), length), length)) % np.uint64(size)
            yield pa.RecordBatch.from_arrays([(bit >> np.uint64(6)).astype(np.int64), (np.uint64(1) << (bit & np.uint64(63))).view(np.int64)], ["place", "bits"])

    marked = frequent.select(*word_columns(length)).mapInArrow(mark, "place long, bits long")
    marked = marked.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[marked.column("place").to_numpy()] = marked.column("bits").to_numpy().view(np.uint64)
    return bits


def candidates(words: np.ndarray, length: int, shorter: np.ndarray | None) -> np.ndarray:
    """All phrases of ``length`` frequent words whose two parts of one word less pass the sieve."""
    n = max(0, len(words) - length + 2)
    fits = np.logical_and.reduce([words[k : k + n] >= 0 for k in range(length - 1)])
    if shorter is not None:
        at = np.flatnonzero(fits)
        bit = hashes(coordinates(words, at, length - 1)) % np.uint64(64 * len(shorter))
        fits[at] = shorter[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)
    return coordinates(words, np.flatnonzero(fits[:-1] & fits[1:]), length)


def add_up(phrases: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct phrases, sorted, and the sum of the counts of each."""
    if not len(n):
        return phrases, n
    order = np.lexsort(phrases[::-1]) if len(phrases) > 1 else np.argsort(phrases[0])
    phrases = phrases[:, order]
    starts = np.flatnonzero(np.append(True, (phrases[:, 1:] != phrases[:, :-1]).any(axis=0)))
    return phrases[:, starts], np.add.reduceat(n[order], starts)


def cells_by_part(phrases: np.ndarray, n: np.ndarray, parts: int) -> pa.RecordBatch:
    """A row for each part that some of the phrases belong to, with these phrases and their counts."""
    part = (hashes(phrases) >> np.uint64(33)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    names, starts = np.unique(part[order], return_index=True)
    columns = [[c.tobytes() for c in np.split(column[..., order], starts[1:], axis=-1)][: len(names)] for column in (phrases, n)]
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), *(pa.array(c, pa.binary()) for c in columns)], ["part", "phrases", "counts"])


def word_columns(length: int) -> list[str]:
    return [f"word_{k}" for k in range(1, length + 1)]


def count_phrases(runs: DataFrame, length: int, min_count: int, total: int, shorter: np.ndarray | None) -> DataFrame:
    """(word_1, word_2, ..., n): the frequent phrases of ``length`` words, as ids.

    ``shorter`` is the sieve of the phrases of one word less, if they have
    more than one. Each task counts what it reads; the counts are added up in
    parts of about ``PART_PAIRS`` of the ``total`` words.
    """
    parts, height = total // PART_PAIRS + 1, (length + 1) // 2
    sent = runs.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = np.zeros(TILE * TILE if length == 2 else 0, np.int64)
        for batch in batches:
            for part in slices(batch, 0, COUNTED_BYTES):
                phrases = candidates(np.frombuffer(b"".join(part.column(0).to_pylist()), np.int32), length, sent.value)
                if length == 2:
                    first, second = phrases[0] >> ID_BITS, phrases[0] & LAST_ID
                    dense = (first < TILE) & (second < TILE)
                    tile += np.bincount(first[dense] * TILE + second[dense], minlength=TILE * TILE)
                    phrases = phrases[:, ~dense]
                yield cells_by_part(*add_up(phrases, np.ones(phrases.shape[1], np.int64)), parts)
        if length == 2:
            used = np.flatnonzero(tile)
            yield cells_by_part((used // TILE << ID_BITS | used % TILE)[None], tile[used], parts)

    def frequent(part: pa.Table) -> pa.Table:
        phrases = np.concatenate([np.frombuffer(x, np.int64).reshape(height, -1) for x in part.column("phrases").to_pylist()], axis=1)
        phrases, n = add_up(phrases, np.frombuffer(b"".join(part.column("counts").to_pylist()), np.int64))
        phrases, n = phrases[:, n >= min_count], n[n >= min_count]
        words = [half for row in phrases for half in (row >> ID_BITS, row & LAST_ID)]
        if length % 2:
            del words[-2]
        return pa.table({**dict(zip(word_columns(length), words)), "n": n})

    counted = runs.mapInArrow(count, "part long, phrases binary, counts binary")
    return counted.groupBy("part").applyInArrow(frequent, ", ".join(f"{c} long" for c in [*word_columns(length), "n"]))


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n) of all phrases of up to ``max_words`` words, and (lang, total) words."""
    counts = stored(count_words(docs), f"{folder}/counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    words = ranked(counts.filter(F.col("n") >= min_count), f"{folder}/vocabulary")
    runs = encode_words(docs, words, folder)
    shorter = words.select(F.col("id").alias("word_1"), "lang", F.col("word").alias("phrase"), "n")
    found, passing = shorter.select("lang", "phrase", "n", F.lit(1).alias("size")), None
    for length in range(2, max_words + 1):
        *before, last = word_columns(length)
        phrases = stored(count_phrases(runs, length, min_count, total, passing), f"{folder}/ids-{length}")
        if length < max_words:
            passing = sieve(phrases, length)
        named = phrases.join(shorter.drop("n"), before).join(words.select(F.col("id").alias(last), "word"), last)
        shorter = stored(named.select(*before, last, "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "n"), f"{folder}/phrases-{length}")
        found = found.unionByName(shorter.select("lang", "phrase", "n", F.lit(length).alias("size")))
    return found, counts.groupBy("lang").agg(F.sum("n").alias("total"))


def _words(phrase: str) -> Column:
    return F.split(phrase, " ")


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_cuts(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of each phrase of two words or more, cut where it scores lowest."""
    counts = phrases.select("lang", "phrase", "n")
    cuts = phrases.filter("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _part(_words("phrase"), 1, F.col("k")), "right": _part(_words("phrase"), F.col("k") + 1, F.col("size"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = f"CAST({SCORE_SCALE} * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r) AS BIGINT)"
    lowest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered_phrases(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, around): the greatest count of a longer phrase around each phrase of two words or more."""
    sizes = F.sequence(F.lit(2), F.col("size") - 1)
    inner = F.flatten(F.transform(sizes, lambda k: F.transform(F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: _part(_words("phrase"), i, k))))
    return phrases.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def mine_phrases(
    df: DataFrame, lang: str, text: str, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, per_language: int = PER_LANGUAGE
) -> DataFrame:
    """Each language's best phrases: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` the parts that it is cut into,
    and ``n`` all words of the language; the score is 2,000,000 a / (l + r),
    rounded down, at the cut where it is lowest. A phrase inside a longer one
    with at least ``COVERED_PERCENT`` of its count is left out. Equal scores
    go to the more frequent phrase, then to the first in byte order. Null
    texts are empty, rows without a language are ``und``, and repeated rows
    count each time.
    """
    folder = new_run_dir(df.sparkSession, "phrases")
    docs = df.select(F.coalesce(F.col(f"`{lang}`"), F.lit(UNDETERMINED)).alias("lang"), F.col(f"`{text}`").alias("text"))
    phrases, totals = frequent_phrases(docs, min_count, max_words, folder)
    scored = score_cuts(phrases).join(covered_phrases(phrases), ["lang", "phrase"], "left")
    covered = F.expr(f"100 * CAST(around AS DECIMAL(20, 0)) >= {COVERED_PERCENT} * CAST(a AS DECIMAL(20, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.filter(~F.coalesce(covered, F.lit(False))).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_language)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
