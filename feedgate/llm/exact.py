"""Exact duplicates by progressive refinement: length, then first characters, then everything.

Two texts are equal when they are identical after white space is deleted. Most
texts differ from all others in length or in their first characters already, so
only texts that are still in company after both are hashed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.store import kept, staying_rows
from feedgate.operators.lookup import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
HEAD_CHARS = 256


def without_spaces(text: Column) -> Column:
    """The text without white space; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_groups(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """The group of equal texts that each document belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``digest`` (SHA-256 of the text without white space; null for a text found
    unique before its full hash was needed, unless ``digest_all``).

    Of equal texts the longest original stays, then the smallest id; a null id
    comes last. Null and blank texts equal the empty text. Rows that repeat an id
    are counted each, and all of them carry that id's decision.
    """
    bare = without_spaces(F.col("text"))
    outline = kept(
        docs.select(
            "doc_id", F.length(bare).alias("length"), F.xxhash64(F.substring(bare, 1, HEAD_CHARS)).alias("head")
        )
    )
    lengths = outline.groupBy("length").count().where("count > 1").select("length")
    alike = outline.join(lengths, "length", "left_semi")
    heads = alike.groupBy("length", "head").count().where("count > 1").select("length", "head")
    suspects = alike.join(heads, ["length", "head"], "left_semi").select(F.col("doc_id").alias("suspect_id")).distinct()
    # Stored, so that the planner knows its size and shuffles the texts only if it has to.
    suspects = stored(suspects, "suspects").withColumn("suspect", F.lit(True))

    texts = docs.select("doc_id", "text")
    full = F.sha2(bare, 256)
    hashed = kept(
        texts.join(suspects, texts.doc_id.eqNullSafe(suspects.suspect_id), "left").select(
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
            F.coalesce("suspect", F.lit(False)).alias("suspect"),
            (full if digest_all else F.when(F.col("suspect"), full)).alias("digest"),
        )
    )
    order = F.struct((-F.col("chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    groups = (
        hashed.where("suspect")
        .groupBy("digest")
        .agg(F.min(order).alias("best"), F.count("*").alias("members"))
        .select("digest", F.col("best.doc_id").alias("best_id"), "members")
    )
    # Texts without company have no part in the join, where they would all meet under a null digest.
    alone = hashed.where("not suspect").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).alias("group_size"), "digest")
    together = hashed.where("suspect").join(groups, "digest").select("doc_id", "best_id", "members", "digest")
    return together.union(alone).select(
        "doc_id",
        F.col("best_id").alias("keep_id"),
        F.col("members").cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("best_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they are."""
    stay = exact_groups(docs, digest_all=True).where("kept").groupBy("doc_id", F.col("digest").alias("mark"))
    return staying_rows(docs, F.sha2(without_spaces(F.col("text")), 256), stay.agg(F.count("*").alias("copies")))
