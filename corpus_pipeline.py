"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept and returns the columns of
``documents``; the last returns where every piece of text stands in the packed
sequences. Between stages the rows are written as Parquet to the session's
shared checkpoint folder, so a lost executor never repeats more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.ngram_join import near_copies
from kiln.llm.packing import cut_pieces, pack
from kiln.llm.quality_rules import judge_quality
from kiln.llm.secrets import find_secrets, redact
from kiln.llm.suffix_dedup import remove_repeated
from kiln.session import broadcast_if_small, work_dir

# Passages of so many words are cut if they occur again, however short the words.
PASSAGE_WORDS = 51


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(rejected.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, judge_quality(docs).where("not kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    return _without(docs, near_copies(docs).where("component_id <> doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or of 400 bytes or more, that occur again; a document may end up empty."""
    left = remove_repeated(docs, whole_characters=True, words=PASSAGE_WORDS).select(
        "doc_id", F.decode("kept", "UTF-8").alias("text"))
    return _with_text(docs, docs.drop("text", "n_chars").join(left, "doc_id"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by its kind in brackets. Null texts stay null; columns of any name are kept."""
    found = broadcast_if_small(find_secrets(docs).where("size(spans) > 0"))
    # Inside a struct, no column can clash with those of the secrets.
    rows = docs.select(F.struct(*docs.columns).alias("doc")).join(found, F.col("doc.doc_id") == found.doc_id, "left")
    text = F.col("doc").getField("text")
    masked = F.when(F.col("spans").isNull(), text).otherwise(redact(text, F.col("spans")))
    return _with_text(docs, rows.select(F.col("doc").withField("text", masked).alias("doc")).select("doc.*"))


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", size).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences; a row for each piece, with its token ids."""
    return pack(cut_pieces(docs, with_ids=True))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
