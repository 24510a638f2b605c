"""The operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one DataFrame. The tables
are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html)
and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.collocations import collocations
from shoplake.llm.html_text import extract_main_text
from shoplake.llm.language import fit_trigrams, identify_languages
from shoplake.llm.minhash import near_duplicate_sets
from shoplake.llm.mixing import mix_sources
from shoplake.llm.packing import pack_documents
from shoplake.llm.quality import judge_quality
from shoplake.llm.simhash import near_duplicates
from shoplake.llm.urls import Rule, host_and_path, judge_urls
from shoplake.llm.warc import read_archives, write_archives
from shoplake.session import new_run_dir

URL_RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))
# A host with one of these words in its name is on the blocklist.
BLOCKED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and every web page, from all evidence each has.

    A page declares a language in its markup and has an address; a document has
    a declared language and a source, which takes the host's place.
    ``doc_id`` is null for pages and ``page_id`` for documents.
    """
    docs, pages = _table(spark, data_dir, "documents"), _table(spark, data_dir, "pages")
    host, _ = host_and_path(F.col("url"))
    texts = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"),
                        F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    texts = texts.unionByName(pages.select(
        F.lit(None).cast("long").alias("doc_id"), "page_id", extract_main_text(F.col("html")).alias("text"),
        F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([A-Za-z-]+)""", 1).alias("declared"),
        F.regexp_extract(host, r"([^.:]+)(?::\d+)?$", 1).alias("suffix"), host.alias("host")))
    table = fit_trigrams(docs.select("text", F.col("lang").alias("language")))
    found = identify_languages(texts, table, F.col("text"), F.col("declared"), F.col("suffix"), F.col("host"),
                               keep=F.struct("doc_id", "page_id"))
    return found.select("doc.doc_id", "doc.page_id", "language", "confidence")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document contributes when sources are mixed to their target weights."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    sizes = mix_sources(docs.select("doc_id", "text", "source"))
    return sizes.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its tokens."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from normal writing and the verdict for every document."""
    judged = judge_quality(_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc.doc_id", *judged.columns[1:])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, then by a blocklist of hosts whose names advertise spam."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    host, _ = host_and_path(F.col("url"))
    blocked = pages.select(host.alias("host")).distinct().where(F.col("host").rlike(
        rf"(^|[.-])({'|'.join(BLOCKED_HOST_WORDS)})([.-]|$)"))
    judged = judge_urls(pages, URL_RULES, blocked)
    return judged.select("doc.page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "fingerprint", "component_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page written to compressed archives and read back from them; a page without an id has none here either."""
    folder = new_run_dir(spark, "warc")
    name = "urn:page:"
    write_archives(_table(spark, data_dir, "pages"), folder, F.concat(F.lit(name), F.col("page_id").cast("string")))
    number = lambda column: F.substring(column, len(name) + 1, 20).try_cast("long")
    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "error")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most."""
    return collocations(_table(spark, data_dir, "documents"))


def similar_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents that share most of its word pairs."""
    return near_duplicate_sets(_table(spark, data_dir, "documents"))
