"""A Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each.

Rows are leaves, in order within their group; runs of eight neighbours share a
parent until one node is left per group, and the groups' nodes join in the same
way up to the root. A proof holds the digests beside the path from a leaf to
the root.

Proofs are found by pointer jumping. Every node starts with the siblings on the
way to its parent; joining the table of nodes with itself then doubles the
distance and strings the segments together, so a tree of height h takes log2(h)
joins. Only inner nodes jump; leaves, seven times as many, take the last jump
once their parents have reached the root.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.session import stored

RUN = 8
MOST_COPIES = 4_096       # how often an ancestor is repeated at most, so that its descendants spread over tasks
LEAF = "leaf:"            # how the ids of leaves begin
LINK = "id string, to string, level int, steps array<struct<left: string, right: string>>"
NO_STEPS = "cast(array() as array<struct<left: string, right: string>>)"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; NULL as a hyphen."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``number``, their place from 0 in the given order, without sorting them in one task.

    Sorted ranges are stored first; the numbers of rows in the ranges before,
    one row per range, give each range its offset.
    """
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("in_range", F.monotonically_increasing_id()), name)
    # The upper bits of that id count the ranges, the lower 33 the rows in each.
    sizes = placed.groupBy(F.shiftright("in_range", 33).alias("range")).agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("before"))
    return (placed.join(before, F.shiftright("in_range", 33) == F.col("range"))
            .withColumn("number", F.col("before") + F.col("in_range").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("in_range", "range", "before"))


def levels(count: int) -> int:
    """How often runs of nodes are joined until one of ``count`` is left."""
    height = 0
    while count > 1:
        count, height = math.ceil(count / RUN), height + 1
    return height


def climb(nodes: DataFrame, tier: str, most: int) -> tuple[DataFrame, DataFrame]:
    """Join runs of nodes into parents until each tree has one node left.

    ``nodes`` holds ``tree``, ``place`` (gapless from 0 in the tree), ``count``
    (of the tree's nodes), ``id`` and ``digest``; ``most`` is the largest count.
    Returns the links of all nodes that got a parent (``id``, ``to``, ``level``
    of the parent, and ``steps``) and the last node of each tree.
    """
    links = nodes.sparkSession.createDataFrame([], LINK)
    tops, at = nodes.where("count = 1"), F.col("at")
    for level in range(1, levels(most) + 1):
        parent = F.concat_ws(":", F.lit(f"{tier}-{level}"), F.col("tree").cast("string"), F.col("run").cast("string"))
        families = stored(
            nodes.where("count > 1").groupBy("tree", F.expr(f"place div {RUN}").alias("run"), "count")
            .agg(F.array_sort(F.collect_list(F.struct("place", "id", "digest"))).alias("members"))
            .select("tree", "run", "count", parent.alias("to"), F.col("members.id").alias("ids"), F.col("members.digest").alias("digests")),
            f"{tier}-level-{level}")
        sides = F.struct(F.array_join(F.slice("digests", F.lit(1), at), "").alias("left"),
                         F.array_join(F.slice("digests", at + 2, F.lit(RUN)), "").alias("right"))
        links = links.unionByName(families.select("to", "digests", F.posexplode("ids").alias("at", "id"))
                                  .select("id", "to", F.lit(level).alias("level"), F.array(sides).alias("steps")))
        nodes = families.select("tree", F.col("run").alias("place"), F.ceil(F.col("count") / RUN).alias("count"),
                                F.col("to").alias("id"), digest(F.array_join("digests", "")).alias("digest"))
        tops = tops.unionByName(nodes.where("count = 1"))
    return links, tops


def to_the_root(links: DataFrame, height: int) -> DataFrame:
    """``links`` of inner nodes with ``steps`` all the way to the root, by pointer jumping.

    ``subroot`` comes along: the first one on the way.
    """
    paths, reach = stored(links, "paths"), 1
    while reach < height:
        # An ancestor has RUN ** reach descendants at this distance; its copies share them.
        copies = min(RUN ** max(reach - 2, 0), MOST_COPIES)
        further = paths.where(F.col("level") > reach + 1).select(
            F.col("id").alias("via"), F.col("to").alias("then"), F.col("steps").alias("further"), F.col("subroot").alias("above"),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
        met = (F.col("to") == F.col("via")) & (F.pmod(F.xxhash64("id"), F.lit(copies)) == F.col("copy"))
        paths = stored(paths.join(further, met, "left").select(
            "id", F.coalesce("then", "to").alias("to"), "level", F.coalesce("subroot", "above").alias("subroot"),
            F.when(F.col("via").isNull(), F.col("steps")).otherwise(F.concat("steps", "further")).alias("steps")), "paths")
        reach *= 2
    return paths


def prove(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Proofs for all ``leaves``, rows with a digest in column ``leaf`` and any other columns.

    Returns ``row`` (the input columns), ``subroot``, ``root`` and ``steps``,
    the proof from leaf to root. Rows with equal ``group`` form one tree, in
    ascending ``order`` (NULL first, ties by digest, so repeated rows stand
    side by side); the groups' last nodes form the top tree, in the order of
    ``group``. A step holds the digests left and right of the path, joined; a
    node without siblings has two empty ones. A single leaf is the root itself,
    with no steps, and an empty table has no proofs.
    """
    rows = numbered(leaves.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.struct(*order, "leaf").alias("key")),
                    ["group", "key"], "numbered-leaves")
    groups = numbered(rows.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("count")), ["group"], "leaf-groups")
    groups = groups.select(F.col("group").alias("of"), "first", "count", F.col("number").alias("tree"))
    rows = rows.select("row", "group", F.concat(F.lit(LEAF), F.col("number").cast("string")).alias("id"), "number")
    most, trees = groups.agg(F.coalesce(F.max("count"), F.lit(0)), F.count(F.lit(1))).first()
    nodes = (rows.join(groups, F.col("group").eqNullSafe(F.col("of")))
             .select("tree", (F.col("number") - F.col("first")).alias("place"), "count", "id", F.col("row.leaf").alias("digest")))
    links, subroots = climb(nodes, "group", most)
    subroots = stored(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(trees).alias("count"), "id", "digest"),
                      "subroots")
    above, last = climb(subroots, "top", trees)
    last = last.first()
    root = F.lit(last["digest"] if last else None).cast("string")
    links = (links.unionByName(above.withColumn("level", F.col("level") + levels(most)))
             .join(subroots.select("id", F.col("digest").alias("subroot")), "id", "left"))
    inner = to_the_root(links.where(~F.col("id").startswith(LEAF)), levels(most) + levels(trees))
    proofs = links.where(F.col("id").startswith(LEAF)).join(
        inner.select(F.col("id").alias("to"), F.col("steps").alias("further"), F.col("subroot").alias("above")), "to", "left").select(
        "id", F.coalesce("subroot", "above").alias("subroot"), F.concat("steps", F.coalesce("further", F.expr(NO_STEPS))).alias("steps"))
    return rows.join(proofs, "id", "left").select(
        "row", F.coalesce("subroot", root).alias("subroot"), root.alias("root"), F.coalesce("steps", F.expr(NO_STEPS)).alias("steps"))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def audit_documents(docs: DataFrame) -> DataFrame:
    """Proofs for all documents, and whether the texts in ``received_text`` still lead to the root.

    ``docs`` holds ``doc_id``, ``source``, ``lang``, ``n_chars``, ``text`` and
    ``received_text``, the text as it arrived elsewhere; other columns are not
    used. Documents form one tree per language. Any column may be NULL, and a
    NULL differs from an empty text. Returns ``doc_id``, the digests ``leaf``,
    ``subroot`` and ``root``, ``proof_sha256`` (digest of the proof's siblings),
    ``folded_root`` (from the received text and the proof) and ``verified``.
    """
    def leaf(text: str) -> Column:
        return row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)))

    changed = ~F.col("received_text").eqNullSafe(F.col("text"))
    leaves = stored(docs.select("doc_id", "lang", leaf("text").alias("leaf"), F.when(changed, leaf("received_text")).alias("received")),
                    "leaves")
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return prove(leaves, "lang", ["doc_id"]).select(
        "row.doc_id", "row.leaf", "subroot", "root", digest(siblings).alias("proof_sha256"),
        folded(F.coalesce("row.received", "row.leaf"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
