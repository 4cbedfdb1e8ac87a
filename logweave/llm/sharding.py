"""Shards of equal size that keep linked documents together, by balanced label propagation.

Links are given as keys: documents that share a key are neighbours. Linked
documents start evenly spread. Turn after turn each one asks for the shard
that holds most of its neighbours. Two shards exchange equal numbers of
documents that want to change places, and free places take some more, so no
shard ever holds more than its share. Every other turn only shards with free
places can be asked for; so a key that holds more documents than a shard can
take fills one shard after another. This ends when the number of cut links
no longer falls. Documents without links then fill what is left, which
makes the counts exact at no cost in cut links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.numbering import numbered
from logweave.session import stored

# Turns in a row that may bring no gain before the search ends: two of each kind.
IDLE_TURNS = 4


def _loads(placed: DataFrame, shards: int) -> list[int]:
    found = dict(placed.groupBy("shard").count().collect())
    return [found.get(s, 0) for s in range(shards)]


def admitted(wishes: dict[tuple[int, int], int], room: list[int]) -> list[tuple[int, int, int]]:
    """(own, shard, places): how many of the documents that want from one shard to another may go.

    As many go each way as come back; the free places of a shard go to those left over.
    """
    free, found = list(room), []
    for (own, shard), n in sorted(wishes.items()):
        swapped = min(n, wishes.get((shard, own), 0))
        more = min(n - swapped, free[shard])
        free[shard] -= more
        found.append((own, shard, swapped + more))
    return found


def propagate(links: DataFrame, placed: DataFrame, capacity: list[int]) -> DataFrame:
    """Move documents of ``placed`` (id, shard) towards the shards of their neighbours in ``links`` (id, key).

    No shard may hold more than its ``capacity`` at the start, and none does at the end.
    """
    shards = len(capacity)
    counts = [f"n{s}" for s in range(shards)]
    best, fewest, idle, turn = placed, None, 0, 0
    while True:
        held = links.join(placed, "id").groupBy("key").agg(
            *[F.count(F.when(F.col("shard") == s, 1)).alias(n) for s, n in enumerate(counts)]
        )
        held = stored(held, "shard-keys")
        n = [F.col(c).cast("decimal(18,0)") for c in counts]
        # Twice the number of pairs of neighbours that are in different shards.
        cut = held.agg(F.sum(sum(n) * sum(n) - sum(x * x for x in n))).first()[0] or 0
        if fewest is None or cut < fewest:
            best, fewest, idle = placed, cut, 0
        else:
            idle += 1
        if not cut or idle == IDLE_TURNS:
            return best
        room = [c - n for c, n in zip(capacity, _loads(placed, shards))]
        only_free = turn % 2 == 0 and any(room)
        pull = links.join(held, "key").groupBy("id").agg(F.min("key").alias("by"), *[F.sum(n).alias(n) for n in counts])
        # Equal pulls are settled by the key and the turn, so that all documents of the key agree.
        options = F.array(*[
            F.when(
                F.lit(room[s] > 0 or not only_free) | (F.col("shard") == s),
                F.struct(F.col(n).alias("n"), F.lit(only_free and room[s] > 0).alias("free"), F.xxhash64("by", F.lit(turn), F.lit(s)).alias("tie"), F.lit(s).alias("s")),
            )
            for s, n in enumerate(counts)
        ])
        asked = pull.join(placed, "id").select("id", F.col("shard").alias("own"), F.array_max(options)["s"].alias("to"))
        moves = stored(asked.where("own <> to").withColumn("way", F.col("own") * shards + F.col("to")), "shard-wishes")
        wishes = {(r["own"], r["to"]): r["count"] for r in moves.groupBy("own", "to").count().collect()}
        places = [(own * shards + to, n) for own, to, n in admitted(wishes, room)]
        quota = placed.sparkSession.createDataFrame(places, "way int, places long")
        let_in = numbered(moves, "way", "id", sum(wishes.values()), "nth").join(F.broadcast(quota), "way").where("nth < places")
        placed = stored(
            placed.join(let_in.select("id", "to"), "id", "left").select("id", F.coalesce("to", "shard").alias("shard")), "shard-places"
        )
        turn += 1


def balanced_shards(ids: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """(id, shard) for every distinct ``id`` that is not null; the shards' counts differ by one at most.

    ``links`` has id and key; null keys link nothing, and neither do keys with
    a single document. An empty table gives an empty result.
    """
    every = stored(ids.select("id").where("id is not null").distinct(), "shard-ids")
    n = every.count()
    capacity = [n // shards + (s < n % shards) for s in range(shards)]
    known = links.where("key is not null").select("id", "key").distinct().join(every, "id")
    shared = known.groupBy("key").count().where("count > 1").select("key")
    linked = stored(known.join(shared, "key"), "shard-links")
    dealt = numbered(linked.select("id").distinct().withColumn("all", F.lit(0)), "all", "id", n, "nth")
    start = stored(dealt.select("id", (F.col("nth") % shards).cast("int").alias("shard")), "shard-places")
    settled = propagate(linked, start, capacity)
    room = [c - load for c, load in zip(capacity, _loads(settled, shards))]
    rest = numbered(every.join(settled, "id", "left_anti").withColumn("all", F.lit(0)), "all", "id", n, "nth")
    through = [sum(room[: s + 1]) for s in range(shards)]
    fill = F.size(F.filter(F.array(*[F.lit(t).cast("long") for t in through]), lambda t: t <= F.col("nth")))
    return settled.union(rest.select("id", fill.alias("shard")))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): equal texts are neighbours, slots count from 0 in each shard.

    ``size`` is the UTF-8 length plus 1. A null text counts as empty, and
    empty texts are neighbours like others. Every row counts on its own, also
    if its doc_id is null or occurs again, so the shards' row counts differ by
    one at most. An empty table gives an empty result. Columns other than
    doc_id and text are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select(
        F.monotonically_increasing_id().alias("id"),
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    facts = stored(facts, "shard-documents")
    placed = facts.join(balanced_shards(facts, facts, shards), "id")
    slots = numbered(placed, "shard", "id", facts.count(), "slot")
    return slots.select("doc_id", "size", "text_crc32", "shard", "slot")
