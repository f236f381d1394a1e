"""The prefix tree of conversations that share their beginnings.

Conversations are often rebuilt from others: the head of a base conversation
followed by own turns. Their prefixes are told apart by fingerprints that can be
put together like the texts themselves, so no rebuilt text is ever made. The
fingerprint of turns ``t1 .. tn`` is the sum of ``hash(ti) * B**i`` modulo a
prime, for three primes. From the running fingerprints of the stored
conversations, that of a head followed by a suffix is

    ``head[k] + (own[j] - own[h]) * B**(k - h)``

Prefixes of equal length and fingerprint form a node of the tree. Every row knows
where its last turn is stored; the turns of each shared node are read there and
compared, and the work is repeated with another ``B`` should any differ.

A node is named by its smallest conversation and its depth. Sums over subtrees
need no walk down the tree: each node counts for its smallest conversation only,
and a node's subtree consists of what its own conversations own below it.

A conversation may have any number of turns. Its running sums are made in blocks
of turns, and each block then adds the sums of the blocks before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.batches import read_table, store
from storelens.operators.skew import join_counted

#: The largest primes below 2**31, so that products fit 64 bits.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
#: Turn numbers, and depths, that one window sorts at most.
BLOCK = 4096
#: Conversation ids that are joined into one text at most, to be hashed.
CHUNK = 4096
#: Longest head that a rebuilt conversation takes from its base.
MAX_HEAD = 8
NODE = ["conv_id", "depth"]
PRINT = ["depth", *[f"f{k}" for k in range(len(PRIMES))]]


def _power(base: int, prime: int, exponent: str) -> str:
    """SQL for ``base ** exponent % prime``, for exponents below 2**32."""
    text = "1L"
    for shift in range(0, 32, 4):
        table = ", ".join(f"{pow(base, digit << shift, prime)}L" for digit in range(16))
        text = f"({text} * element_at(array({table}), cast(shiftright({exponent}, {shift}) & 15 as int) + 1) % {prime}L)"
    return text


def _base(attempt: int, k: int) -> int:
    """A base of the fingerprints, another one for each attempt."""
    return int.from_bytes(hashlib.sha256(f"{attempt}.{k}".encode()).digest()[:4], "big") % (PRIMES[k] - 2) + 2


def place_turns(conversations: DataFrame, attempt: int = 0) -> DataFrame:
    """Every turn with its ``place`` in the conversation, from 1, and the
    fingerprint ``f0 ..`` of all turns up to it. Turns are ordered by number (null
    first), role and text."""
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62))).alias("block"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    rows = rows.withColumn("place", F.row_number().over(inside).cast("long"))
    terms = {
        f"f{k}": F.expr(f"pmod(xxhash64({k + len(PRIMES) * attempt}, role, text), {p}L) * {_power(_base(attempt, k), p, 'place')} % {p}L")
        for k, p in enumerate(PRIMES)
    }
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({f: F.sum(term).over(so_far) % p for (f, term), p in zip(terms.items(), PRIMES)})
    turns = store(rows.withColumn("bytes", F.octet_length("text").cast("long")).drop("turn"), "turns")

    # Places and fingerprints so far count from the start of the block. Most
    # conversations have one block; later blocks add what comes before them.
    prints = [f"f{k}" for k in range(len(PRIMES))]
    blocks = turns.groupBy("conv_id", "block").agg(F.max("place").alias("size"), *[F.max_by(f, "place").alias(f) for f in prints])
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    blocks = blocks.withColumns({f"shift{k}": F.expr(_power(_base(attempt, k), p, "before")) for k, p in enumerate(PRIMES)})
    earlier = {f"e{k}": F.sum(F.col(f"f{k}") * F.col(f"shift{k}") % p).over(before) for k, p in enumerate(PRIMES)}
    later = blocks.withColumns(earlier).where("before > 0").drop("size", *prints)
    placed = turns.join(later, ["conv_id", "block"], "left")
    whole = {f"f{k}": F.expr(f"coalesce((e{k} + f{k} * shift{k}) % {p}L, f{k})") for k, p in enumerate(PRIMES)}
    placed = placed.withColumns({**whole, "place": F.expr("place + coalesce(before, 0)")})
    return placed.select("conv_id", "place", "role", "text", "bytes", *prints)


def rebuilt_prefixes(turns: DataFrame, head: Column, base: Column, attempt: int = 0) -> DataFrame:
    """A row per conversation and prefix of its rebuilt form, the empty one
    included: fingerprint, bytes of the last turn and where it is stored.

    ``head`` and ``base`` are expressions of ``conv_id``: the number of turns, up
    to ``MAX_HEAD``, to take from the start of which conversation.
    """
    prints = PRINT[1:]
    near = F.when(F.col("place") <= MAX_HEAD, F.struct("place", "bytes", *prints))
    stored = turns.groupBy("conv_id").agg(F.count("*").alias("n"), F.sort_array(F.collect_list(near)).alias("first"))
    stored = stored.withColumns({"h": head.cast("int"), "base": base})
    bases = stored.select(F.col("conv_id").alias("base"), F.col("first").alias("base_first"))
    facts = stored.join(bases, "base", "left").withColumn("head", F.expr("coalesce(slice(base_first, 1, h), array())"))
    facts = facts.withColumn("k", F.size("head")).withColumn("length", F.expr("k + greatest(n - h, 0)"))
    # What turns a running fingerprint of the own turns into one of the rebuilt ones.
    for k, p in enumerate(PRIMES):
        back = ", ".join(f"{pow(_base(attempt, k), -steps, p)}L" for steps in range(MAX_HEAD + 1))
        facts = facts.withColumns({
            f"back{k}": F.expr(f"element_at(array({back}), h - k + 1)"),
            f"start{k}": F.expr(f"coalesce(get(head, k - 1).f{k}, 0L)"),
            f"cut{k}": F.expr(f"coalesce(get(first, h - 1).f{k}, 0L)"),
        })
    facts = store(facts.drop("first", "base_first"), "conversations")

    taken = facts.selectExpr("conv_id", "base AS source", "length", "inline(head)")
    taken = taken.selectExpr("conv_id", "place AS depth", "length", "bytes", "source", "place", *prints)
    own = join_counted(turns.select("conv_id", "place", "bytes", *prints), facts.drop("base", "head"), "conv_id").where("place > h")
    own = own.selectExpr(
        "conv_id", "place - h + k AS depth", "length", "bytes", "conv_id AS source", "place",
        *[f"(start{k} + pmod(f{k} - cut{k}, {p}L) * back{k}) % {p}L AS f{k}" for k, p in enumerate(PRIMES)],
    )
    empty = facts.selectExpr("conv_id", "0L AS depth", "length", "0L AS bytes", "NULL AS source", "NULL AS place", *[f"0L AS {f}" for f in prints])
    rows = own.unionByName(taken).unionByName(empty)
    return store(rows.withColumn("ends", F.col("depth") == F.col("length")).drop("length"), "prefixes")


def _differ(members: DataFrame, turns: DataFrame) -> bool:
    """Whether some node holds prefixes that end with different turns."""
    places = members.where("source IS NOT NULL").select(F.col("owner"), "depth", "source", "place").distinct()
    several = places.groupBy("owner", "depth").agg(F.count("*").alias("n")).where("n > 1")
    wanted = join_counted(store(places, "places"), several, ["owner", "depth"]).drop("n")
    texts = wanted.join(turns.select(F.col("conv_id").alias("source"), "place", "role", "text"), ["source", "place"])
    turn = F.struct("role", "text")
    return not texts.groupBy("owner", "depth").agg((F.min(turn) != F.max(turn)).alias("d")).where("d").isEmpty()


def _subtree_sums(rows: DataFrame) -> DataFrame:
    """``rows (conv_id, depth, owner, saved, leaves)`` with both summed over each
    conversation from the depth on down."""
    sums = ["saved", "leaves"]
    rows = store(rows.withColumn("block", -F.floor(F.col("depth") / BLOCK)), "sums")
    inside = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.sum(c).alias(c) for c in sums])
    deeper = blocks.select("conv_id", "block", *[F.sum(c).over(before).alias(f"more_{c}") for c in sums]).where("more_saved IS NOT NULL")
    local = rows.withColumns({c: F.sum(c).over(inside) for c in sums}).join(deeper, ["conv_id", "block"], "left")
    return local.withColumns({c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in sums})


def _end_hashes(ends: DataFrame) -> DataFrame:
    """Per node ``(owner, depth)``, the SHA-256 of its sorted, comma-joined ``conv_id``.

    The ids are sorted and joined in chunks of nearby ids. A hash runs over its
    input in order, so one task then reads the chunks of a node one by one."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, made, node, digest = ["conv_id", "depth", "ends_sha256"], [], None, None
        for batch in batches:
            for owner, depth, _, ids in zip(*[column.to_pylist() for column in batch.columns]):
                if (owner, depth) == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        made.append((*node, digest.hexdigest()))
                    node, digest = (owner, depth), hashlib.sha256(ids.encode())
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*made)], names)
                made = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*node, digest.hexdigest())], names)

    chunk = F.floor(F.col("conv_id") / CHUNK).alias("chunk")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    chunks = ends.groupBy("owner", "depth", chunk).agg(F.array_join(ids, ",").alias("ids"))
    rows = chunks.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "chunk")
    return rows.mapInArrow(task, "conv_id long, depth long, ends_sha256 string")


def prefix_tree(conversations: DataFrame, head: Column, base: Column) -> DataFrame:
    """The nodes of the prefix tree over all rebuilt conversations.

    ``conversations`` holds ``conv_id``, ``turn``, ``role`` and ``text``; further
    columns are ignored. A null role or text is the empty one, and a repeated row
    is a turn of its own. The root, depth 0, holds every conversation, also one
    without turns; an empty table has no root. For the columns see
    ``rebuilt_conversation_tree``; for ``head`` and ``base``, ``rebuilt_prefixes``.
    """
    attempt = 0
    while True:
        turns = place_turns(conversations, attempt)
        prefixes = rebuilt_prefixes(turns, head, base, attempt)
        nodes = store(
            prefixes.groupBy(*PRINT).agg(
                F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.max("ends").alias("ends")
            ),
            "nodes",
        )
        shared = nodes.where("n > 1").select(*PRINT, F.col("conv_id").alias("owner"), "n")
        members = store(join_counted(prefixes, shared, PRINT).drop(*PRINT[1:]), "members")
        if not _differ(members, turns):
            break
        attempt += 1

    above = members.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent"))
    parent = F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id"))
    nodes = nodes.select(*NODE, "n", "ends").join(above, NODE, "left").withColumn("parent", parent)
    nodes = store(nodes, "nodes-and-parents")
    single = nodes.where("n = 1").select(
        *NODE,
        F.col("parent").alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(F.col("ends"), 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.sha2(F.when(F.col("ends"), F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"),
    )
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    several = nodes.where("n > 1").join(children.agg(F.count("*").alias("n_children")), NODE, "left").fillna(0, "n_children")

    # Each node's savings, and one for each node without children, count for the
    # conversation that names the node.
    saved = F.when(F.col("conv_id") == F.col("owner"), (F.col("n") - 1) * F.col("bytes")).otherwise(0)
    leaves = nodes.where("n = 1 AND ends").select(*NODE).union(several.where("n_children = 0").select(*NODE))
    owned = members.select(*NODE, "owner", saved.alias("saved"), F.lit(0).alias("leaves")).unionByName(
        leaves.selectExpr("conv_id", "depth + 1 AS depth", "NULL AS owner", "0 AS saved", "1 AS leaves")
    )
    sums = _subtree_sums(owned).where("owner IS NOT NULL").groupBy(F.col("owner").alias("conv_id"), "depth")
    sums = sums.agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    several = several.join(sums, NODE).join(_end_hashes(members.where("ends")), NODE, "left")
    return single.unionByName(
        several.select(
            *NODE, F.col("parent").alias("parent_conv_id"), F.col("n").alias("n_convs"), "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def rebuilt_conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of all conversations, each rebuilt on the nearest multiple of five.

    A conversation starts with up to eight turns of that base, as many as its id's
    checksum says. Per node: smallest member ``conv_id``, ``depth``,
    ``parent_conv_id``, members ``n_convs``, ``n_children``, childless nodes below
    ``n_leaves``, the bytes ``saved_tokens`` that storing its subtree once saves, and
    a hash of the conversations that end there.
    """
    conv = F.col("conv_id")
    head = F.crc32(conv.cast("string")) % (MAX_HEAD + 1)
    return prefix_tree(read_table(spark, folder, "conversations"), head, conv - F.pmod(conv, F.lit(5)))
