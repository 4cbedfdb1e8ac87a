"""A Merkle manifest of a table: one root digest, and for each row a proof that it belongs there.

The rows of a tree are put in order and cut into aligned blocks. A block's
subtree is hashed in one task. The blocks then swap digests in rounds, like
the wings of a butterfly: in each round the members of a group of ``fanout``
neighbouring subtrees tell each other their digests, and every member hashes
the common parent for itself. Each round widens what a block knows by one
level, so after the last one every block holds the root and the upper part of
its rows' proofs, and nothing has to be passed down again. The roots of all
trees are joined under one root in the same way.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import stored

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_ROWS = 4096
# monotonically_increasing_id holds the partition above this bit and the place in it below.
PLACE_BITS = 33


def row_digest(*columns: str) -> Column:
    """SHA-256 of the values of a row, each with its length in bytes before it, or as ``-`` for a null."""
    values = [F.col(c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*marked), 256)


def in_order(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 and so on in the order of some columns, nulls first. Only sizes of partitions are gathered."""
    laid = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    laid = stored(laid, "merkle-order")
    part = F.shiftright("_at", PLACE_BITS)
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = laid.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << PLACE_BITS) - 1)
    return laid.join(starts, part == F.col("_part")).select(*rows.columns, place.alias(name))


def height(nodes: int, fanout: int) -> int:
    """Levels above ``nodes`` nodes until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // fanout), levels + 1
    return levels


def subtree(leaves: list[str], levels: int, fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest of a subtree, and for each level what stands before and after each node in its run."""
    sides, nodes = [], leaves
    for _ in range(levels):
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        sides.append([("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))])
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], sides


def exchanged(nodes: DataFrame, most: int, fanout: int) -> DataFrame:
    """(tree, node, digest, proof): the root of each node's tree and the proof of the node, by butterfly exchange.

    ``nodes`` has (tree, node, digest, nodes): node numbers from 0 and how
    many the tree has, ``most`` at the most. Where a subtree lacks the partner
    of a node because the tree ends, its existing nodes share the work.
    """
    known = nodes.withColumn("proof", F.expr("cast(array() as array<struct<before: string, after: string>>)"))
    for turn in range(height(most, fanout)):
        span = fanout**turn
        own = f"(node div {span}) % {fanout}"
        start = f"(node div {span}) * {span}"
        partners = f"""filter(flatten(transform(sequence(0, {fanout - 1}), to -> if(to = {own}, array(node),
            transform(sequence(node % {span}, {span - 1}L, least({span}L, nodes - {start})),
                      low -> {start} + (to - {own}) * {span} + low)))), n -> n < nodes)"""
        sent = known.withColumn("to", F.explode(F.expr(partners))).selectExpr(
            "tree", "nodes", "to as node", f"struct({own} as place, digest, if(to = node, proof, null) as proof) as sent"
        )
        runs = sent.groupBy("tree", "node", "nodes").agg(F.sort_array(F.collect_list("sent")).alias("run"))
        joined = lambda which: f"array_join(transform(filter(run, s -> s.place {which} {own}), s -> s.digest), '')"
        mine = f"filter(run, s -> s.place = {own})[0]"
        known = runs.selectExpr(
            "tree", "node", "nodes",
            f"if(nodes > {span}, sha2(array_join(run.digest, ''), 256), {mine}.digest) as digest",
            f"if(nodes > {span}, concat({mine}.proof, array(struct({joined('<')} as before, {joined('>')} as after))), {mine}.proof) as proof",
        )
    return known.select("tree", "node", "digest", "proof")


def _proven(leaves: DataFrame, fanout: int) -> DataFrame:
    """(tree, key, leaf, seen) with subroot, root and proof."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_ROWS:
        levels += 1
    block_rows = fanout**levels
    placed = in_order(leaves, ["tree", "key", "leaf"], "_place")
    sizes = stored(placed.groupBy(F.col("tree").alias("_name")).agg(F.min("_place").alias("_start"), F.count("*").alias("_size")), "merkle-trees")
    trees = in_order(sizes, ["_name"], "_tree")
    most, n_trees = sizes.agg(F.max("_size"), F.count("*")).first()
    blocks_of = F.ceil(F.col("_size") / block_rows)
    nodes = placed.join(trees, F.col("tree").eqNullSafe(F.col("_name"))).withColumn("_block", F.expr(f"(_place - _start) div {block_rows}"))

    def hashed(rows: pd.DataFrame) -> tuple[pd.DataFrame, str, list]:
        rows = rows.sort_values("_place")
        return rows, *subtree(rows["leaf"].tolist(), min(levels, height(int(rows["_size"].iat[0]), fanout)), fanout)

    def block_digest(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        return pd.DataFrame([(first["_tree"], first["_block"], hashed(rows)[1], first["_nodes"])], columns=["tree", "node", "digest", "nodes"])

    narrow = nodes.select("_tree", "_block", "_place", "leaf", "_size", blocks_of.alias("_nodes"))
    lower = narrow.groupBy("_tree", "_block").applyInPandas(block_digest, "tree long, node long, digest string, nodes long")
    blocks = stored(exchanged(lower, -(-(most or 0) // block_rows), fanout), "merkle-blocks")
    tops = blocks.where("node = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("node"), "digest", F.lit(n_trees).cast("long").alias("nodes"))
    roots = exchanged(tops, n_trees, fanout).select(F.col("node").alias("tree"), F.col("digest").alias("root"), F.col("proof").alias("above"))
    upper = blocks.join(roots, "tree").select(
        F.col("tree").alias("_tree"), F.col("node").alias("_block"), F.col("digest").alias("subroot"), "root", F.concat("proof", "above").alias("proof")
    )
    flat = upper.select("_tree", "_block", "subroot", "root", F.col("proof.before").alias("before"), F.col("proof.after").alias("after"))

    def row_proofs(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, _, sides = hashed(rows)
        top = above.iloc[0]
        out = rows[["tree", "key", "leaf", "seen"]].assign(subroot=top["subroot"], root=top["root"])
        for side, name in enumerate(("before", "after")):
            rest = list(top[name])
            out[name] = [[level[i // fanout**n][side] for n, level in enumerate(sides)] + rest for i in range(len(rows))]
        return out

    schema = "tree string, key string, leaf string, seen string, subroot string, root string, before array<string>, after array<string>"
    # As text, since pandas turns whole numbers beside a null into floats.
    names = {c: F.col(c).cast("string") for c in ("tree", "key")}
    rows = nodes.withColumns(names).select("_tree", "_block", "_place", "_size", "tree", "key", "leaf", "seen").groupBy("_tree", "_block")
    proven = rows.cogroup(flat.groupBy("_tree", "_block")).applyInPandas(row_proofs, schema)
    back = {c: F.col(c).cast(kind) for c, kind in leaves.select("tree", "key").dtypes}
    return proven.withColumns(back | {"proof": F.arrays_zip("before", "after")}).drop("before", "after")


def manifest(
    docs: DataFrame, columns: tuple[str, ...] = DOCUMENT_COLUMNS, tree: str = "lang", key: str = "doc_id",
    received: DataFrame | None = None, fanout: int = 8,
) -> DataFrame:
    """(tree, key, leaf, seen, subroot, root, proof) of every row, under the column names of ``tree`` and ``key``.

    ``leaf`` is the digest of the given columns. The rows of one tree are
    ordered by ``key``, and every ``fanout`` nodes in a row have one parent,
    up to the tree's ``subroot``. The subroots, in the order of the tree names
    with null first, lead to ``root`` in the same way. ``proof`` lists, from
    the leaf upwards, the digests before and after the node in its run.

    ``seen`` is the digest of the row with this key in ``received``, another
    copy of the table, for ``folded_root`` to check; null where it has none.
    Where a key has several different rows there, the smallest digest counts.

    Nulls and empty or very long values are told apart by their digests. Rows
    without a key come first, and repeated rows are leaves of their own. An
    empty table has no rows and no root. Further columns are not read.
    """
    leaves = docs.select(F.col(tree).alias("tree"), F.col(key).alias("key"), row_digest(*columns).alias("leaf"))
    if received is None:
        leaves = leaves.withColumn("seen", F.lit(None).cast("string"))
    else:
        other = received.groupBy(F.col(key).alias("_key")).agg(F.min(row_digest(*columns)).alias("seen"))
        leaves = leaves.join(other, F.col("key").eqNullSafe(F.col("_key")), "left").drop("_key")
    return _proven(leaves, fanout).withColumnsRenamed({"tree": tree, "key": key})


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))
