"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir): it takes the documents that
the one before kept and returns those that it keeps, with the same columns. The
last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.llm.decontaminate import drop_contaminated
from feedgate.llm.exact import drop_exact_duplicates
from feedgate.llm.language import drop_unidentified, fit_languages
from feedgate.llm.near import drop_near_duplicates
from feedgate.llm.packing import packed_pieces
from feedgate.llm.queries import table, tokenizer_file
from feedgate.session import work_dir

#: Documents that have this share of their word sequences in common teach a model the same.
SIMILAR_PERCENT = 80


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be found."""
    return drop_unidentified(docs, fit_languages(docs))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return drop_near_duplicates(docs, percent=SIMILAR_PERCENT)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack what is left into sequences of 1024 ids."""
    return packed_pieces(docs, tokenizer_file())


STAGES = [
    ("identify languages", keep_identified),
    ("drop exact duplicates", keep_distinct),
    ("drop near duplicates", keep_dissimilar),
    ("drop benchmark passages", keep_clean),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on ``documents``; each one's result is written and read again by the next."""
    docs = table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
