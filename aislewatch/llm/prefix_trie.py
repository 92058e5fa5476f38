"""The trie of turn sequences that a set of conversations has in common.

Every turn is stood for by an id of its role and text, and ``BLOCK`` successive turns of a
conversation are the id columns of one row. A single ROLLUP over these columns aggregates all
prefixes at once; ``grouping_id`` tells how long each is. A longer conversation goes on in further
rows, grouped under the node where the row before ended. Those nodes are found in a number of
passes that grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import cut_lineage, ship_package
from .ordering import with_positions

#: Turns in one row.
BLOCK = 8

_TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
_WORDS = [f"w{i}" for i in range(1, BLOCK + 1)]
_ROOT = 0


def turn_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``block``, and ids and word counts of the block's turns; one empty block for no turns."""
    narrow = turns.where("conv_id is not null").select(
        "conv_id", "turn",
        F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("id"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    placed = with_positions(narrow, [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("id")], "at")
    starts = placed.groupBy("conv_id").agg(F.min("at").alias("start"))
    at = F.col("at") - F.col("start")
    slotted = placed.join(starts, "conv_id").select(
        "conv_id", F.floor(at / BLOCK).alias("block"), (at % BLOCK).alias("slot"), "id", "words"
    )
    columns = [F.max(F.when(F.col("slot") == i, F.col(c))).alias(f"{name}{i + 1}")
               for c, name in (("id", "t"), ("words", "w")) for i in range(BLOCK)]
    blocks = slotted.groupBy("conv_id", "block").agg(*columns)
    silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(starts, "conv_id", "left_anti")
    return blocks.unionByName(silent.withColumn("block", F.lit(0).cast("long")), allowMissingColumns=True)


def with_prior_nodes(blocks: DataFrame) -> DataFrame:
    """Add ``prior`` and ``here``, the nodes before and after a full block, and ``before``, the words up to it.

    In each pass a block takes in the span of blocks just before its own, so spans double.
    """
    blocks = cut_lineage(blocks)
    words = sum((F.coalesce(w, F.lit(0)) for w in _WORDS), F.lit(0))
    spans = blocks.select("conv_id", "block", F.xxhash64(*_TURNS).alias("here"), words.alias("upto"))
    last = blocks.agg(F.max("block")).first()[0] or 0
    reach = 1
    while reach <= last:
        earlier = spans.select("conv_id", (F.col("block") + reach).alias("block"), F.col("here").alias("_here"), F.col("upto").alias("_upto"))
        spans = cut_lineage(spans.join(earlier, ["conv_id", "block"], "left").select(
            "conv_id", "block",
            F.when(F.col("_here").isNull(), F.col("here")).otherwise(F.xxhash64("_here", "here")).alias("here"),
            (F.col("upto") + F.coalesce("_upto", F.lit(0))).alias("upto"),
        ))
        reach *= 2
    prior = spans.select("conv_id", (F.col("block") + 1).alias("block"), F.col("here").alias("prior"), F.col("upto").alias("before"))
    return blocks.join(spans.drop("upto"), ["conv_id", "block"]).join(prior, ["conv_id", "block"], "left").fillna(
        {"prior": _ROOT, "before": 0}
    )


def _with_node(rows: DataFrame) -> DataFrame:
    """Add ``level``, the number of turn columns in use, and ``depth`` and ``node`` of the last turn in them."""
    level = sum((F.col(t).isNotNull().cast("long") for t in _TURNS), F.lit(0))
    node = F.when(level == 0, F.col("prior")).when(level == BLOCK, F.col("here")).otherwise(F.xxhash64("prior", *_TURNS))
    return rows.withColumns({"level": level, "depth": F.col("block") * BLOCK + level, "node": node})


def _rolled_up(blocks: DataFrame, measures: str) -> DataFrame:
    """Measures of every prefix, and its node.

    A conversation that ends within a row has nulls there; prefixes that would end in one are dropped,
    and so is a later row's empty prefix, which is the node where the row before ended.
    """
    columns = ", ".join(_TURNS)
    rolled = blocks.sparkSession.sql(
        f"SELECT block, prior, {columns}, grouping_id() AS left_out, max(here) AS here, {measures} "
        f"FROM {{blocks}} GROUP BY block, prior, ROLLUP ({columns})",
        blocks=blocks,
    )
    used = BLOCK - F.bit_count("left_out")
    return _with_node(rolled).where((F.col("level") == used) & ((used > 0) | (F.col("block") == 0))).drop("left_out")


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, read in order and never gathered."""
    ship_package(ends.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for depth, key, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (depth, key) == node:
                    running.update(b",%d" % conv)
                else:
                    if node is not None:
                        done.append((*node, running.hexdigest()))
                    node, running = (depth, key), hashlib.sha256(b"%d" % conv)
            yield _digest_rows(done)
        if node is not None:
            yield _digest_rows([(*node, running.hexdigest())])

    order = ["depth", "node", "conv_id"]
    return ends.select(*order).repartition("depth", "node").sortWithinPartitions(*order).mapInArrow(
        digest, "depth long, node long, ends_sha256 string"
    )


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["depth", "node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per distinct sequence of first turns (role and text), from the empty one on.

    ``turns`` has ``conv_id``, ``turn`` (the order, nulls first), ``role`` and ``text``; null roles and texts are
    empty, and turns with equal numbers stand in an order that only their content sets.
    ``conversations`` (``conv_id``) may name more conversations, without turns. Rows without an id are left out;
    without any conversation there is no row.

    A node has ``conv_id``, the smallest conversation that starts with it; ``depth``, its turns;
    ``parent_conv_id``; ``n_convs``, the conversations that start with it; ``n_children``; and, for the tree
    under it, ``n_leaves`` and ``saved_tokens``: the words that need not be computed again when a
    shared prefix is computed once. ``ends_sha256`` stands for the sorted list of conversations that end there.
    """
    listed = turns if conversations is None else conversations
    blocks = cut_lineage(with_prior_nodes(turn_blocks(turns, listed)))
    own = [F.when(F.col("level") >= i + 1, F.coalesce(w, F.lit(0))).otherwise(0) for i, w in enumerate(_WORDS)]
    upto = F.col("before") + sum(own, F.lit(0))
    last_own = sum((F.when(F.col("level") == i + 1, F.col(w)).otherwise(0) for i, w in enumerate(_WORDS)), F.lit(0))
    parent = F.when(F.col("level") == 1, F.col("prior")).when(
        F.col("level") > 1, F.xxhash64("prior", *[F.when(F.col("level") > i + 1, F.col(t)) for i, t in enumerate(_TURNS)])
    )
    words = ", ".join(f"max({w}) AS {w}" for w in _WORDS)
    nodes = cut_lineage(_rolled_up(blocks, f"count(*) AS n_convs, min(conv_id) AS conv_id, max(before) AS before, {words}").select(
        "depth", "node", "conv_id", "n_convs", parent.alias("parent"), (upto - last_own).alias("earlier")
    ))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = cut_lineage(nodes.join(children, ["depth", "node"], "left").fillna(0, "n_children"))

    # A conversation is the smallest of all nodes from some depth on; what it says before, a smaller one has said.
    ends = _with_node(blocks).groupBy("conv_id").agg(
        F.max(F.struct("depth", "node", upto.alias("words"))).alias("end")
    ).select("conv_id", "end.*")
    first_said = nodes.groupBy("conv_id").agg(
        F.min_by("earlier", "depth").alias("earlier"), F.max(F.expr("int(n_children = 0)")).alias("leaf")
    )
    repeated = ends.join(first_said, "conv_id", "left").select(
        "conv_id", F.coalesce("earlier", "words").alias("repeated"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    sums = _rolled_up(blocks.join(repeated, "conv_id"),
                      "sum(repeated) - min_by(repeated, conv_id) AS repeated, sum(leaf) AS n_leaves")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums.select("depth", "node", "repeated", "n_leaves"), ["depth", "node"])
        .join(parents, ["depth", "parent"], "left")
        .join(_digests(ends), ["depth", "node"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("repeated") - (F.col("n_convs") - 1) * F.col("earlier")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
