"""Merkle manifest of a dataset: one digest for all of it, and a short proof for each row.

The rows of a source are leaves in the order of their ids. Every 16 consecutive nodes, a
run, are hashed into one node of the next level, until one is left; the sources' digests
are hashed on in the same way. A row's proof is what its run lacks on every level: whoever
has it can show that a row belongs to the dataset without seeing any other.

A window partition is one run. Lag and lead columns at each fixed offset hold the siblings of a
node; the slot of a node and the length of its run decide which of them exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.store import kept
from feedgate.operators.lookup import stored
from feedgate.sources.staging import number_rows

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row's fields, each with its size in bytes; ``changed`` takes the place of columns."""
    fields = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        sized = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        fields.append(F.coalesce(sized, F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: the digests of a node's run on either side of it, joined."""
    run = Window.partitionBy("tree", "run").orderBy("place")
    slot, length = F.col("place") % RUN, F.least(F.lit(RUN), F.col("size") - F.col("run") * RUN)
    before = [F.when(slot >= k, F.lag("node", k).over(run)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("node", k).over(run)) for k in range(1, RUN)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: each run's first child hashes the run. A tree with one node left keeps it."""
    digest = F.when(F.col("size") == 1, F.col("node")).otherwise(F.sha2(F.concat("node", "after"), 256))
    place = F.col("run")
    return _with_siblings(nodes).where(F.col("place") % RUN == 0).select(
        "tree", place.alias("place"), F.floor(place / RUN).alias("run"), F.ceil(F.col("size") / RUN).alias("size"),
        digest.alias("node"),
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of all trees, from the leaves up to one node for each tree."""
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(kept(_parents(levels[-1])))
        size = -(-size // RUN)
    return levels


def _with_steps(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The leaves with ``steps``, the siblings on their way up, and the columns of ``top``, one row for each tree."""
    top = top.withColumn("up_place", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        up = top.withColumnsRenamed({"tree": "up_tree", "steps": "up_steps"})
        own = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(_STEPS))
        joined = _with_siblings(level).join(up, (F.col("tree") == F.col("up_tree")) & (F.col("run") == F.col("up_place")))
        steps = F.concat(own, F.col("up_steps"))
        last = level is levels[0]
        kept_columns = level.columns if last else ["tree", F.col("place").alias("up_place")]
        roots = [c for c in top.columns if c not in ("tree", "steps", "up_place")]
        top = joined.select(*kept_columns, *roots, steps.alias("steps"))
    return top


def _placed(rows: DataFrame, first: Column, size: Column) -> DataFrame:
    """Numbered ``rows`` with their place in a tree of ``size`` leaves that begins at number ``first``."""
    place = F.col("number") - first
    return rows.withColumns({"place": place, "run": F.floor(place / RUN), "size": size})


def prove_rows(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot`` (digest of the source), ``root`` (of everything) and ``steps``.

    ``leaves`` needs ``source``, ``doc_id`` and ``leaf``; further columns stay as they are, whatever
    their names but those that this function adds. ``steps`` has for each level the joined
    digests ``before`` and ``after`` the node on the way from the leaf to the root.

    Sources are in the order of their bytes, a missing one first; so are missing ids. Rows
    that repeat an id are leaves of their own, in the order of their digests.
    """
    own = leaves.columns
    numbered = number_rows(
        kept(leaves.select(F.struct(*own).alias("row"), "source", "doc_id", "leaf")), ["source", "doc_id", "leaf"], "number"
    )
    sources = stored(numbered.groupBy("source").agg(F.min("number").alias("tree"), F.count("*").alias("rows")), "sources")
    sources = sources.withColumnRenamed("source", "name")
    placed = _placed(numbered.join(sources, F.col("source").eqNullSafe(F.col("name"))), F.col("tree"), F.col("rows"))
    levels = _levels(placed.select("tree", "place", "run", "size", F.col("leaf").alias("node"), "row"))

    subroots = levels[-1].select(F.col("tree").alias("source_tree"), F.col("node").alias("subroot"))
    subroots = number_rows(subroots, ["source_tree"], "number").withColumn("tree", F.lit(0).cast("long"))
    total = F.lit(sources.count())
    above = _levels(_placed(subroots, F.lit(1), total).withColumn("node", F.col("subroot")))
    root = above[-1].select("tree", F.col("node").alias("root"), F.array().cast(_STEPS).alias("steps"))
    if len(above) == 1:
        top = above[0].select("source_tree", "subroot", F.col("node").alias("root"), F.array().cast(_STEPS).alias("steps"))
    else:
        top = _with_steps(above, root).select("source_tree", "subroot", "root", "steps")
    top = stored(top.withColumnRenamed("source_tree", "tree"), "subroots")
    if len(levels) == 1:
        proven = levels[0].join(top, "tree")
    else:
        proven = _with_steps(levels, top)
    return proven.select("row.*", "subroot", "root", "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a row's ``leaf`` and its ``steps``."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all digests in ``steps``, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step.before, step.after)), ""), 256)
