"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame that is written as Parquet and read again as the next
step's documents. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.language import LANGUAGES, fit_trigrams, identify_languages
from shoplake.llm.mixing import mix_sources, repeated
from shoplake.llm.packing import pack_documents
from shoplake.llm.quality import judge_quality
from shoplake.llm.queries import tokenizer_file
from shoplake.llm.simhash import near_duplicates
from shoplake.operators.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text or in no known language; ``lang`` of the others becomes the language found."""
    table = fit_trigrams(docs.select("text", F.col("lang").alias("language")))
    # The verdict follows from these columns, so their hashes name the documents it is about.
    evidence = [F.xxhash64("text", "lang", "source").alias("h1"), F.hash("source", "lang", "text").alias("h2")]
    found = identify_languages(docs, table, F.col("text"), F.col("lang"), F.lit(None).cast("string"),
                               F.col("source"), keep=F.struct(*evidence, F.col("lang").alias("declared")))
    # Most documents declare their own language, so only the others are looked up.
    differing = staged(found.where(~F.col("language").eqNullSafe(F.col("doc.declared")))
                       .select("doc.h1", "doc.h2", "language").distinct(), "differing-languages")
    rows = docs.where(F.length(F.trim("text")) > 0).select(F.struct("*").alias("doc"), *evidence)
    rows = rows.join(differing, ["h1", "h2"], "left").where(F.col("language").isNull() | F.col("language").isin(*LANGUAGES))
    return rows.select(F.col("doc").withField("lang", F.coalesce("language", "doc.lang")).alias("doc")).select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike normal writing in their language."""
    return judge_quality(docs).where("kept").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return near_duplicates(docs).where("kept").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents until each source has its share of the words."""
    return repeated(mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences: one row per piece, with its tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("languages", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one starts."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
