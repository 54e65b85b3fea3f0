"""Benchmark decontamination: finds the benchmark passages that documents contain.

Every benchmark item is cut into windows of ``WINDOW_WORDS`` consecutive words,
and every window into shingles of ``SHINGLE_WORDS`` words. A document that
contains a window holds all its shingles, so the rarest of them alone must
lead to it: windows and documents are joined on that one. A candidate must lie
inside the document, and counts only if the shingles that cover the window all
stand at their places. Shingles are compared as text, so nothing is
approximate.

Documents meet the benchmark's shingles once, map-side while those fit a
broadcast; all that follows works on the few matches. Copies of a text share
their matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterqa.jobs.standard import new_run_dir

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# Size of the benchmark's shingles up to which they are broadcast; beyond it the join shuffles.
MAX_BROADCAST_BYTES = 64 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text, A-Z in lower case; none for null."""
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), lambda w: w != "")


def _shingles(words: Column, size: int) -> Column:
    """(at, shingle) of every run of ``size`` words."""
    last = F.size(words) - size
    each = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(i.alias("at"), F.concat_ws(" ", F.slice(words, i + 1, size)).alias("shingle")))
    return F.when(last >= 0, each)


def text_key(text: Column) -> Column:
    """128-bit digest of a text, by which copies share their matches."""
    return F.unhex(F.md5(text))


def benchmark_windows(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """(item_id, window, length): every window of every item; ``window`` is its words, space-joined."""
    words = benchmark.select(F.col(f"`{item}`").cast("string").alias("item_id"), words_of(F.col(f"`{text}`")).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = words.select("item_id", length.alias("length"), F.explode_outer(F.transform(starts, lambda i: F.concat_ws(" ", F.slice("words", i, length)))).alias("window"))
    return windows.distinct()


def window_shingles(windows: DataFrame) -> DataFrame:
    """(window, length, offset, shingle, covers): the shingles of each distinct window.

    ``covers`` marks those that together hold every word of the window.
    """
    words = F.split("window", " ")
    size = F.least(F.col("length"), F.lit(SHINGLE_WORDS))
    offsets = F.sequence(F.lit(0), F.col("length") - size)
    cut = F.transform(offsets, lambda i: F.struct(i.alias("offset"), F.concat_ws(" ", F.slice(words, i + 1, size)).alias("shingle")))
    each = windows.select("window", "length").distinct().select("window", "length", F.inline(cut))
    return each.withColumn("covers", (F.col("offset") % SHINGLE_WORDS == 0) | (F.col("offset") == F.col("length") - SHINGLE_WORDS))


def shingle_matches(documents: DataFrame, text: str, shingles: DataFrame, sizes: list[int], broadcast: bool) -> DataFrame:
    """(key, n_words, at, shingle): places in distinct texts that hold one of ``shingles``."""
    column = F.col(f"`{text}`")
    words = documents.filter(column.isNotNull()).select(text_key(column).alias("key"), words_of(column).alias("words"))
    each = F.flatten(F.filter(F.array(*(_shingles(F.col("words"), size) for size in sizes)), lambda s: s.isNotNull()))
    # An outer explode: the filter that Spark derives from an inner one would split the text again for every word.
    placed = words.select("key", F.size("words").alias("n_words"), each.alias("each")).select("key", "n_words", F.inline_outer("each"))
    return placed.join(F.broadcast(shingles) if broadcast else shingles, "shingle").distinct()


def occurrences(matches: DataFrame, parts: DataFrame) -> DataFrame:
    """(key, start, length, window): every place where a text holds a whole window."""
    rarity = matches.groupBy("shingle").agg(F.count("*").alias("places"))
    known = parts.join(rarity, "shingle", "left")
    prefix = known.groupBy("window", "length").agg(
        F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "offset", "shingle")).alias("rarest"),
        F.count_if("covers").alias("needed"),
    )
    prefix = prefix.filter("rarest.places > 0").select("window", "length", "needed", "rarest.offset", "rarest.shingle")
    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    candidates = matches.join(prefix, "shingle").filter(inside).select("key", start.alias("start"), "window", "length", "needed")
    wanted = candidates.join(parts.filter("covers").select("window", "offset", "shingle"), "window")
    wanted = wanted.withColumn("at", F.col("start") + F.col("offset"))
    held = wanted.join(matches.select("key", "at", "shingle"), ["key", "at", "shingle"])
    return held.groupBy("key", "start", "length", "window", "needed").agg(F.count("*").alias("found")).filter("found = needed").drop("needed", "found")


def find_contamination(documents: DataFrame, text: str, benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """Adds ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to every document.

    ``n_hit`` counts the words inside any occurrence of a window, ``items``
    lists the ids of the items with occurring windows, in order. An item of
    fewer words than a window is one window; one without words is none. Null
    texts have no words. Items without an id still hit words. Every row is
    judged by its text, so repeated rows and ids stay apart.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "decontamination")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    windows = stored(benchmark_windows(benchmark, item, item_text), "windows")
    parts = stored(window_shingles(windows), "shingles")
    size = parts.agg(F.sum(F.octet_length("shingle") + 64), F.collect_set(F.least("length", F.lit(SHINGLE_WORDS)))).first()
    matches = stored(shingle_matches(documents, text, parts.select("shingle").distinct(), sorted(size[1]) or [SHINGLE_WORDS], (size[0] or 0) <= MAX_BROADCAST_BYTES), "matches")
    found = stored(occurrences(matches, parts), "occurrences")

    spans = F.collect_set(F.struct("start", "length"))
    covered = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s.start, s.start + s.length - 1))))
    hits = found.groupBy("key").agg(F.size(covered).cast("long").alias("n_hit"))
    items = found.select("key", "window").distinct().join(windows.filter("item_id is not null"), "window")
    items = items.groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    result = hits.join(items, "key", "left").withColumnRenamed("key", "__key")

    column = F.col(f"`{text}`")
    n_words = F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")
    counted = documents.drop("n_words", "n_hit", "items", "contaminated").withColumns({"__key": text_key(column), "n_words": n_words})
    judged = counted.join(result, "__key", "left").drop("__key")
    judged = judged.withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")),
        "items": F.coalesce("items", F.array().cast("array<string>")),
    })
    return judged.withColumn("contaminated", F.col("n_hit") > 0)
