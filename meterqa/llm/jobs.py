"""Text jobs over a folder of tables, each taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterqa.llm import decontamination, languages, line_dedup, near_duplicates, personal_data, phrases, quality, sharding, tokenization, toxicity, url_filters
from meterqa.sources.tables import read_table

# Shards of the training corpus.
SHARDS = [f"shard-{i:03d}" for i in range(256)]

# Language editions to take or leave, by host and path.
SITE_RULES = [
    url_filters.UrlRule("allow", "com/"),
    url_filters.UrlRule("block", "example.com/en/"),
    url_filters.UrlRule("allow", "www.example.com/en/"),
    url_filters.UrlRule("block", "net/es/"),
    url_filters.UrlRule("block", "net/fr/"),
]


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = quality.trusted_documents(documents, read_table(spark, tables_dir, "labels"))
    return quality.judge_quality(marked, "text", "trusted").drop("text", "trusted")


def drop_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, those dropped as shared by ten documents, and the hash of what stays."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    clean = line_dedup.drop_common_lines(documents, "text")
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    groups = near_duplicates.near_duplicate_groups(documents, "text", "doc_id")
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def place_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "n_chars")
    return sharding.assign_shards(documents, "doc_id", SHARDS).select("doc_id", "slot", "shard")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and hashes of its ids, of the text decoded from them and of their byte spans."""
    model = tokenization.read_model(tokenization.default_model_path())
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokenization.encode_texts(documents, "text", model, digests=True, drop=("text",)).drop("ids", "starts", "ends")


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which site rule."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, "url", SITE_RULES).drop("url")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items these come from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, tables_dir, "benchmark")
    found = decontamination.find_contamination(documents, "text", benchmark, "item_id", "text")
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def find_document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of strict matches by kind, and all spans."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, "text")
    strict = F.filter("spans", lambda s: s.strict)
    kinds = F.transform(strict, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    base = F.sha2(personal_data.span_list(strict), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, personal_data.span_list(F.col("spans")).alias("spans"))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(documents, "doc_id", "text", labels, "toxic")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def predict_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    judged = languages.identify_languages(documents, "text", "lang", ~held_out)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def mine_document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 best phrases of two to four words, with their counts."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"), "lang", "text")
