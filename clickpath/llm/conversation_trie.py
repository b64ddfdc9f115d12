"""Prefix trie of conversations, to see which openings they share and how much shared computation saves.

A node is a distinct sequence of first turns; conversations that start with it are its members. The root is the
empty sequence. Each node has a digest of 128 bits, made of its turns and their places.

Counts of members are added up by digest. Sums over subtrees are taken in shards of whole paths: a shard numbers
its distinct digests by a minimal perfect hash (each slot keeps its digest, so that a lookup is verified), scatters
the values of the nodes into flat arrays by slot, and adds each slot to that of its parent, deepest nodes first.
A node's value counts in one shard only, that of its smallest member, so the sums of all shards add up exactly.

Nothing depends on how many conversations share an opening or how long one is: shards have about ``SHARD_ROWS``
rows, and a long conversation is cut into stretches of ``STRETCH`` turns that go to different tasks.

Defined results: turns follow ``turn`` (null first), then role and text; repeated rows are turns of their own. Null
roles and texts are empty. Texts with the same first characters and role in one place follow their digest. Other
columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpath.llm.words import WORD, mixed
from clickpath.session import stored

STRETCH = 4096
SHARD_ROWS = 1_000_000

#: Characters of a text that decide the order of turns in the same place.
_OPENING = 64
#: Ids that are joined to one text before a digest over many of them is taken.
_IDS = 1 << 16
_KEY = ["key1", "key2"]
_U = np.uint64


class SlotTable:
    """A minimal perfect hash over distinct 128-bit digests: n digests have the slots 0 to n-1.

    Each round hashes the digests left over into a field of twice their number. Those alone in their place keep it.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.fields, self.size = [], len(keys)
        left, first = keys, 0
        while len(left):
            at = self._places(left, len(self.fields), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            self.fields.append((first + np.cumsum(alone) - 1, alone))
            first += int(alone.sum())
            left = left[~alone[at]]
        self.keys = np.zeros_like(keys)
        self.keys[self._find(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys[:, 0] + mixed(keys[:, 1] + _U(level))) % _U(size)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (numbers, alone) in enumerate(self.fields):
            at = self._places(keys[left], level, len(alone))
            slots[left[alone[at]]] = numbers[at[alone[at]]]
            left = left[~alone[at]]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that the table lacks."""
        slots = self._find(keys)
        return np.where((slots >= 0) & (self.keys[slots] == keys).all(axis=1), slots, -1) if self.size else slots


def subtree_sums(keys: np.ndarray, parents: np.ndarray, depth: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct digests of some paths, and the sums of ``values`` over the subtree of each."""
    table = SlotTable(np.unique(keys, axis=0))
    slots, sums = table.slots(keys), np.zeros((table.size, values.shape[1]), dtype=np.int64)
    np.add.at(sums, slots, values)
    parent, level = np.full(table.size, -1), np.zeros(table.size, dtype=np.int64)
    parent[slots], level[slots] = table.slots(parents), depth
    order = np.argsort(-level, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        nodes = nodes[parent[nodes] >= 0]
        np.add.at(sums, parent[nodes], sums[nodes])
    return table.keys, sums


def gathered(union: DataFrame) -> DataFrame:
    """Gives a union as many tasks, and files when written, as one of its shuffled parts instead of those of all."""
    return union.coalesce(int(union.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _totals_elsewhere(rows: DataFrame, total: Callable, names: list[str], first: int, last: int, *also: Column) -> DataFrame:
    """Per stretch of a conversation, totals over those ``first`` to ``last`` away from it, where there are any."""
    sums = rows.groupBy("conv_id", "stretch").agg(*(total(c).alias(c) for c in names), *also)
    others = W.partitionBy("conv_id").orderBy("stretch").rowsBetween(first, last)
    return sums.withColumns({c: total(c).over(others) for c in names}).where(F.col(names[0]).isNotNull())


def _running(rows: DataFrame, total: Callable, names: list[str], *order: str | Column) -> DataFrame:
    """Adds running totals over each conversation. Earlier stretches enter as one row at the head of each stretch."""
    heads = _totals_elsewhere(rows, total, names, W.unboundedPreceding, -1).withColumn("head", F.lit(1))
    so_far = W.partitionBy("conv_id", "stretch").orderBy(F.desc_nulls_last("head"), *order).rowsBetween(W.unboundedPreceding, 0)
    joined = rows.unionByName(heads, allowMissingColumns=True)
    return joined.withColumns({f"{c}_so_far": total(c).over(so_far) for c in names}).where("head IS NULL").drop("head")


def _stretch(place: Column) -> Column:
    return F.floor(place / STRETCH)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth, from 0: the digests of the node there and of its parent, and the words of the last text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    compact = turns.select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, _OPENING).alias("opening"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), _stretch(F.coalesce("turn", F.lit(0))).alias("stretch"), F.lit(1).alias("n"),
    )
    placed = _running(compact, F.sum, ["n"], F.asc_nulls_first("turn"), "role", "opening", "a", "b").withColumn("depth", F.col("n_so_far"))
    # A node's digest combines those of its turns, each of which depends on its place.
    own = {"turn1": F.xxhash64("depth", "a", "b"), "turn2": F.xxhash64("b", "a", "depth"), "stretch": _stretch(F.col("depth"))}
    keyed = placed.select("conv_id", "depth", "words", *(v.alias(k) for k, v in own.items()))
    nodes = _running(keyed, F.bit_xor, ["turn1", "turn2"], "depth").select(
        "conv_id", "depth", "words", F.col("turn1_so_far").alias("key1"), F.col("turn2_so_far").alias("key2"),
        *(F.col(f"turn{i}_so_far").bitwiseXOR(F.col(f"turn{i}")).alias(f"parent{i}") for i in (1, 2)),
    )
    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = everyone.distinct().select("conv_id", *(F.lit(0).cast("long").alias(c) for c in ("depth", "words", *_KEY)))
    return nodes.unionByName(roots, allowMissingColumns=True)


def _sum_shards(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaves and saved tokens in the subtree of each node, in parts that are still to be added up."""
    names = ["n_leaves", "saved_tokens"]
    place = ["depth", *_KEY, "parent1", "parent2"]
    saved = (F.col("n_convs") - 1) * F.col("words")
    owned = nodes.select("conv_id", *place, F.col("leaf").cast("long").alias("n_leaves"), saved.alias("saved_tokens"))
    rows = paths.select("conv_id", *place, *(F.lit(0).cast("long").alias(c) for c in names)).unionByName(owned)
    rows = rows.withColumn("stretch", _stretch(F.col("depth")))
    # What lies in later stretches of a conversation counts at the end of each earlier one.
    end = F.max_by(F.struct(*place), "depth").alias("end")
    later = _totals_elsewhere(rows, F.sum, names, 1, W.unboundedFollowing, end).select("conv_id", "stretch", "end.*", *names)
    inside = F.col("depth") % STRETCH > 0
    rows = rows.unionByName(later).withColumns({c: F.when(inside, F.col(c)).otherwise(-1) for c in ("parent1", "parent2")})
    shards = max(1, -(-paths.count() // SHARD_ROWS))

    def add_up(table: pa.Table) -> pa.Table:
        column = lambda *columns: np.column_stack([table[c].to_numpy() for c in columns])
        keys, sums = subtree_sums(column(*_KEY).view(_U), column("parent1", "parent2").view(_U), column("depth")[:, 0], column(*names))
        return pa.table(dict(zip([*_KEY, *names], [*keys.view(np.int64).T, *sums.T], strict=True)))

    shard = F.pmod(F.xxhash64("conv_id", "stretch"), F.lit(shards)).alias("shard")
    return rows.groupBy(shard).applyInArrow(add_up, "key1 long, key2 long, n_leaves long, saved_tokens long")


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 over the sorted ids of the conversations that end at a node, joined by commas."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        row = lambda: pa.RecordBatch.from_pylist([{"key1": key[0], "key2": key[1], "ends_sha256": state.hexdigest()}])
        for batch in batches:
            for key1, key2, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == (key1, key2):
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    yield row()
                key, state = (key1, key2), hashlib.sha256(ids.encode())
        if key:
            yield row()

    ends = paths.groupBy("conv_id").agg(F.max_by(F.struct(*_KEY), "depth").alias("end")).select("end.*", "conv_id")
    block = F.col("conv_id") - F.pmod("conv_id", F.lit(_IDS))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    blocks = ends.groupBy(*_KEY, block.alias("block")).agg(ids.alias("ids"))
    return blocks.repartition(*_KEY).sortWithinPartitions(*_KEY, "block").select(*_KEY, "ids").mapInArrow(digest, "key1 long, key2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over the rows ``conv_id, turn, role, text``; ``conversations`` may add ids without a turn.

    Per node: its smallest member and depth, the parent's smallest member, members, children, leaves in its subtree,
    the tokens saved if every turn of the subtree is computed once and not for each member, and a digest of the
    conversations that end there.
    """
    paths = stored(gathered(conversation_paths(turns, conversations)), "conversation-paths")
    parent = [F.col("parent1").alias("key1"), F.col("parent2").alias("key2")]
    continued = paths.where("depth > 0").select(*parent, F.lit(False).alias("leaf"))
    found = gathered(paths.unionByName(continued, allowMissingColumns=True)).groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"), F.coalesce(F.min("leaf"), F.lit(True)).alias("leaf"),
        *(F.max(c).alias(c) for c in ("depth", "words", "parent1", "parent2")),
    )
    nodes = stored(found, "conversation-nodes")
    children = nodes.where("depth > 0").select(*parent, F.lit(1).cast("long").alias("n_children"))
    about = nodes.drop("words", "leaf")
    for more in (children, _sum_shards(paths, nodes), _end_digests(paths)):
        about = about.unionByName(more, allowMissingColumns=True)
    sums = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")}
    known = {c: F.max(c).alias(c) for c in ("conv_id", "depth", "n_convs", "parent1", "parent2", "ends_sha256")}
    about = gathered(about).groupBy(*_KEY).agg(*sums.values(), *known.values())
    parents = nodes.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    return about.join(parents, ["parent1", "parent2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *sums, F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
