"""A Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf. Per source, runs of consecutive digests become one digest, level
by level, down to one for the source; the sources' digests are joined in the same way to
one root. Whoever knows the root can check a single delivered row: its proof holds the
digests beside it on every level.

Proofs are built by pointer jumping. Each node first holds the siblings on the way to
its parent. A self-join then appends what the ancestor at the end of that way holds, which
doubles the distance, so the number of joins grows with the logarithm of the height.
Leaves travel in runs of siblings and take the finished way of their run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.common import stored
from shoplytics.operators.ranking import global_row_number

#: Every ``1 << STEP`` consecutive nodes become one.
STEP = 4
#: Nodes whose ancestors are looked up together; an ancestor of more is copied once for each such block.
BLOCK = 12
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def _no_way() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>")


def hashed(*values: Column) -> Column:
    """SHA-256 of the joined values in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*values), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: every value with its length in bytes before it, NULL as a dash."""
    texts = [v.cast("string") for v in values]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return hashed(*(F.coalesce(s, F.lit("-")) for s in sized))


def fold(leaf: Column, way: Column) -> Column:
    """The root that follows from a leaf and its siblings on every level."""
    return F.aggregate(way, leaf, lambda digest, s: hashed(s["before"], digest, s["after"]))


def _siblings(members: Column, place: Column) -> Column:
    """What stands before and after a member of a run."""
    return F.struct(
        F.array_join(F.slice(members, F.lit(1), place), "").alias("before"),
        F.array_join(F.slice(members, place + 2, F.lit(1 << STEP)), "").alias("after"),
    )


def _joined_runs(nodes: DataFrame, level: int) -> DataFrame:
    """Runs of the nodes of one level: their digests in order, and the digest of the node above."""
    above = nodes.groupBy("tree", "n", F.shiftright("at", STEP).alias("at")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("at").alias("k"), "digest"))).alias("run")
    )
    above = above.withColumn("members", F.transform("run", lambda m: m["digest"])).drop("run")
    return stored(above.withColumn("digest", F.sha2(F.array_join("members", ""), 256)).withColumn("level", F.lit(level)))


def _ways(runs: DataFrame, height: int) -> DataFrame:
    """For every node above the leaves, its siblings on each level up to the root of its tree.

    ``runs`` hold the digests of such nodes. Roots have no row.
    """
    place = F.explode(F.sequence(F.lit(0), F.size("members") - 1))
    child = runs.select("tree", "n", "level", "at", "members", place.alias("place")).select(
        "tree", "n", (F.col("level") - 1).alias("level"), (F.shiftleft("at", STEP) + F.col("place")).alias("at"),
        F.array(_siblings(F.col("members"), F.col("place"))).alias("way"),
    )
    ways, distance = stored(child), 1
    while distance < height - 1:
        # The ancestor at this distance has a way of its own unless it is the root.
        more = F.expr(f"n > shiftleft(1L, {STEP} * (level + {distance}))")
        first = F.shiftright(F.shiftleft("at", STEP * distance), BLOCK)
        last = F.expr(
            f"shiftright(least(shiftleft(at + 1, {STEP * distance}) - 1, shiftright(n - 1, {STEP} * (level - {distance}))), {BLOCK})"
        )
        ancestors = ways.where(F.col("level") > distance).select(
            "tree", (F.col("level") - distance).alias("level"), F.col("at").alias("up"),
            F.explode(F.sequence(first, last)).alias("block"), F.col("way").alias("rest"),
        )
        going = ways.where(more).withColumns(
            {"up": F.shiftright("at", STEP * distance), "block": F.shiftright("at", BLOCK)}
        )
        longer = going.join(ancestors, ["tree", "level", "up", "block"]).select(
            "tree", "n", "level", "at", F.concat("way", "rest").alias("way")
        )
        ways, distance = stored(longer.unionByName(ways.where(~more))), 2 * distance
    return ways


def _tree(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Join the ``digest`` of all leaves of each ``tree``.

    Returns runs of leaves (``leaves``, the rows in order; ``digests``; ``way``, from the
    run to the root of its tree) and the root digest of every tree.
    """
    fields = [c for c in leaves.columns if c != "tree"]
    placed = global_row_number(leaves, [F.col(c) for c in ("tree", *order)], "place").drop("row_total")
    trees = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    block = lambda place: F.shiftright(place, BLOCK)
    spread = trees.withColumn("block", F.explode(F.sequence(block(F.col("first")), block(F.col("first") + F.col("n") - 1))))
    at = F.col("place") - F.col("first")
    runs = (
        placed.withColumn("block", block(F.col("place")))
        .join(spread, ["tree", "block"])
        .groupBy("tree", "n", F.shiftright(at, STEP).alias("at"))
        .agg(F.sort_array(F.collect_list(F.struct("place", *fields))).alias("leaves"))
        .withColumn("digests", F.transform("leaves", lambda leaf: leaf["digest"]))
    )
    # The only leaf of a tree is its root as it is.
    digest = F.when(F.col("n") == 1, F.col("digests")[0]).otherwise(F.sha2(F.array_join("digests", ""), 256))
    runs = stored(runs.withColumn("digest", digest))

    largest = trees.agg(F.max("n")).collect()[0][0] or 0
    nodes, height = runs.select("tree", "n", "at", "digest"), 1
    roots = nodes.where(F.col("n") <= 1 << STEP)
    levels = []
    while largest > 1 << (STEP * height):
        height += 1
        level = _joined_runs(nodes.where(F.col("n") > 1 << (STEP * (height - 1))), height)
        levels.append(level)
        nodes = level.select("tree", "n", "at", "digest")
        roots = roots.union(nodes.where(F.col("n") <= 1 << (STEP * height)))
    roots = roots.select("tree", "n", F.col("digest").alias("root"))
    if not levels:
        return runs.drop("digest").withColumn("way", _no_way()), roots
    joined = levels[0]
    for level in levels[1:]:
        joined = joined.unionByName(level)
    ways = _ways(joined, height).where("level = 1").select("tree", "at", "way")
    runs = runs.drop("digest").join(ways, ["tree", "at"], "left")
    return runs.withColumn("way", F.coalesce("way", _no_way())), roots


def _each_leaf(runs: DataFrame) -> DataFrame:
    """One row per leaf: its fields and its whole way, own siblings first."""
    place = F.posexplode("leaves").alias("k", "leaf")
    own = F.when(F.col("n") > 1, F.array(_siblings(F.col("digests"), F.col("k")))).otherwise(_no_way())
    others = [c for c in runs.columns if c not in ("leaves", "digests", "way")]
    return runs.select(*others, "digests", "way", place).select(*others, "leaf.*", F.concat(own, "way").alias("way"))


def prove_rows(docs: DataFrame, delivered: Column | None = None) -> DataFrame:
    """Digest, source digest, root and proof of every row, and whether a delivered copy of its text passes.

    ``delivered`` is the text that arrived, by default the stored one. ``folded_root``
    is the root that follows from the delivered row and the proof; ``verified`` says that it
    is the root of the dataset. ``way`` holds the siblings of each level.

    Rows are in the order of ``doc_id`` within their source, NULL first, equal ids in the order of
    their digests. Every input row is a leaf of its own, also where rows repeat. NULL is a
    source like others and differs from an empty one. An empty table gives no rows. Only the
    columns ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text`` are read.
    """
    values = {c: F.col(c) for c in COLUMNS}
    leaf = row_digest(*values.values())
    arrived = leaf if delivered is None else row_digest(*(values | {"text": delivered}).values())
    # Sorts NULL before the empty string.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), "doc_id", leaf.alias("digest"), arrived.alias("arrived")))
    runs, subroots = _tree(leaves, ["doc_id", "digest", "arrived"])

    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "n", F.col("root").alias("digest"))
    top, root = _tree(sources.withColumnRenamed("n", "rows"), ["source_tree"])
    top = _each_leaf(top).join(root.select("tree", "root"), "tree").select(
        F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("way").alias("top_way"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(F.col("rows") - 1, STEP + BLOCK))).alias("block"),
    )
    ways = (
        runs.withColumn("block", F.shiftright("at", BLOCK))
        .join(top, ["tree", "block"])
        .withColumn("way", F.concat("way", "top_way"))
        .drop("top_way", "block")
    )
    proofs = _each_leaf(ways).withColumn("folded_root", fold(F.col("arrived"), F.col("way")))
    siblings = F.flatten(F.transform("way", lambda s: F.array(s["before"], s["after"])))
    return proofs.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"), "way",
    )
