"""The operators applied to the whole tables of one folder, each reduced to a compact result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.decontaminate import contamination
from feedgate.llm.exact import exact_groups
from feedgate.llm.html_text import extract_pages
from feedgate.llm.language import fit_languages, identify_languages
from feedgate.llm.licenses import scan_licenses
from feedgate.llm.near import near_groups
from feedgate.llm.packing import packed_pieces
from feedgate.llm.ranking import rank_documents
from feedgate.llm.substrings import repeated_passages
from feedgate.llm.token_files import read_token_files, write_token_files
from feedgate.llm.urls import judge_urls
from feedgate.llm.vectors import nearest_vectors
from feedgate.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
#: Every third document, by a checksum of its id, is kept out of training.
FOLDS, HELD_OUT = 3, 1


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(doc_id: str = "doc_id"):
    """The fold of a document; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS


def training_documents(docs: DataFrame) -> DataFrame:
    return docs.where(fold() != HELD_OUT)


def decontaminate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document names a licence, and which."""
    found = scan_licenses(table(spark, sf_dir, "documents"))
    family = F.filter("places", lambda p: p.family)

    def labels(places: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(places.label)))

    return found.select(
        "doc_id", "n_words", F.size(family).cast("long").alias("n_base"), F.array_min(family.word).alias("first_word"),
        F.array_max(family.word).alias("last_word"), labels(family).alias("base_labels"),
        labels(F.col("places")).alias("labels"), F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, by a model that never saw the held-out third."""
    docs = table(spark, sf_dir, "documents")
    found = identify_languages(docs, fit_languages(training_documents(docs)))
    return found.select("doc_id", (fold() == HELD_OUT).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each page."""
    return extract_pages(table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def deduplicate_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that earlier ones have."""
    found = repeated_passages(table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_groups(table(spark, sf_dir, "documents"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place and checksum in token files written and read again."""
    path = work_dir(spark, "token-files")
    write_token_files(table(spark, sf_dir, "documents"), path, tokenizer_file(), end_id=2)
    found = read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 ids."""
    pieces = packed_pieces(table(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of each page's URL."""
    return judge_urls(table(spark, sf_dir, "pages"))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts of each document, and which one of them stays."""
    return exact_groups(table(spark, sf_dir, "documents"), digest_all=True).withColumnRenamed("digest", "text_sha256")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one."""
    return nearest_vectors(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def rank_documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by their words."""
    return rank_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
