"""Mixing sources to target weights, where documents may belong to several sources.

Documents are aggregated by the set of sources they belong to. A minimum-cost flow routes words from these
patterns to the sources' quotas; the second and third use of a document cost more than the first, so
repetition is spread as evenly as the quotas allow. Documents are then taken in a seeded order; one that is
larger than what its pattern has still to supply is passed over, until no unused document fits.

The flow is solved on the driver over sums: one row per pattern and one per source, whatever the number of
documents. Defined results: a null text has size 0; a null source is a source of its own; documents without
words are taken as often as their pattern's others and add nothing; repeated rows are chosen together.
"""

from __future__ import annotations

import heapq
from collections.abc import Hashable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.llm.words import word_counts
from clickpath.session import stored
from clickpath.sources.tables import read_table

MOST_USES = 3
SEED = 20250101

#: Places in the seeded order have 62 bits; those that agree in all but the lowest 50 make one of 4,096 steps.
STEP_BITS = 50

#: Documents of a pattern that are read one by one in a round, unless a single step has more.
READ_AT_ONCE = 2_000


def weighted_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3), most_uses: int = MOST_USES) -> dict[str | None, float]:
    """Shares the total size among sources by weight; no source gets over ``most_uses`` times its size.

    Sources take the weights in turn, in code point order, null last. What a full source cannot take is
    shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, rest = float(sum(sizes.values())), order
    while rest:
        unit = left / sum(weight[s] for s in rest)
        full = [s for s in rest if unit * weight[s] > most_uses * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in rest}
        targets |= {s: float(most_uses * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        rest = [s for s in rest if s not in targets]
    return targets


def route_words(patterns: dict[Hashable, tuple[int, tuple]], quotas: dict[str | None, int], most_uses: int = MOST_USES) -> dict[Hashable, int]:
    """Words each pattern supplies under the cheapest flow that fills the quotas as far as possible.

    ``patterns``: size and sources of each pattern. The n-th use of a pattern's words costs n - 1.
    """
    nodes = {("pattern", p): k for k, p in enumerate(patterns, 2)}
    nodes |= {("source", s): k for k, s in enumerate(quotas, 2 + len(patterns))}
    out: list[list[int]] = [[] for _ in range(len(nodes) + 2)]
    to, room, cost = [], [], []

    def edge(a: int, b: int, capacity: int, price: int) -> None:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            out[x].append(len(to))
            to.append(y)
            room.append(c)
            cost.append(p)

    uses: dict[Hashable, list[int]] = {}
    for p, (size, members) in patterns.items():
        uses[p] = []
        for n in range(most_uses):
            uses[p].append(len(to))
            edge(0, nodes["pattern", p], size, n)
        for s in members:
            edge(nodes["pattern", p], nodes["source", s], most_uses * size, 0)
    for s, quota in quotas.items():
        edge(nodes["source", s], 1, quota, 0)
    height = [0] * len(out)
    while True:  # cheapest augmenting path, by Dijkstra on costs reduced by the heights
        far, by, queue = {0: 0}, {}, [(0, 0)]
        while queue:
            d, a = heapq.heappop(queue)
            if d > far[a]:
                continue
            for e in out[a]:
                if room[e] > 0 and d + cost[e] + height[a] - height[to[e]] < far.get(to[e], 1 << 60):
                    far[to[e]] = d + cost[e] + height[a] - height[to[e]]
                    by[to[e]] = e
                    heapq.heappush(queue, (far[to[e]], to[e]))
        if 1 not in far:
            return {p: sum(room[e ^ 1] for e in edges) for p, edges in uses.items()}
        longest = max(far.values())
        height = [h + far.get(a, longest) for a, h in enumerate(height)]
        path, a = [], 1
        while a != 0:
            path.append(by[a])
            a = to[by[a] ^ 1]
        step = min(room[e] for e in path)
        for e in path:
            room[e] -= step
            room[e ^ 1] += step


def first_fit(units: DataFrame, wanted: dict[int, int]) -> list[tuple[int, int, int]]:
    """Goes along the seeded order and takes each unit that is no larger than what its group still wants.

    ``units`` has ``group``, ``place`` and ``words``; ``wanted`` holds the words for each group. Returns rows of
    group, place and limit: from that place on, only units of at most ``limit`` words are taken. Each round takes
    whole steps while all their units fit, and reads the next ``READ_AT_ONCE`` units or so one by one.
    """
    spark = units.sparkSession
    limits = still = [(g, 0, n) for g, n in wanted.items() if n > 0]
    along = W.partitionBy("group").orderBy("step")

    def read(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        group, left, limit, end = (table[c][0].as_py() for c in ("group", "left", "limit", "end"))
        out = []
        for place, words in zip(table["place"].to_pylist(), table["words"].to_pylist(), strict=True):
            if words <= left:
                left -= words
            elif words <= limit:
                limit = left
                out.append((group, place, left))
        out.append((group, end, left))
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["group", "place", "limit"])

    while still:
        now = F.broadcast(spark.createDataFrame(still, "group long, start long, limit long"))
        fitting = units.join(now, "group").where("place >= start and words <= limit").withColumn("step", F.shiftright("place", STEP_BITS))
        steps = fitting.groupBy("group", "step").agg(F.sum("words").alias("words"), F.count(F.lit(1)).alias("n"), F.first("limit").alias("limit"))
        steps = steps.withColumn("left", F.col("limit") - F.sum("words").over(along) + F.col("words")).where("words > left")
        steps = steps.withColumns({"read": F.sum("n").over(along), "least": F.first("n").over(along)}).where(F.col("read") <= F.greatest(F.lit(READ_AT_ONCE), "least"))
        part = steps.groupBy("group").agg(F.min("step").alias("first"), F.max("step").alias("last"), F.min_by("left", "step").alias("left"))
        rows = fitting.join(F.broadcast(part), "group").where("step between first and last")
        rows = rows.select("group", "place", "words", "left", "limit", F.shiftleft(F.col("last") + 1, STEP_BITS).alias("end"))
        found = [tuple(r) for r in rows.groupBy("group").applyInArrow(read, "group long, place long, limit long").collect()]
        limits = limits + found
        ends: dict[int, tuple[int, int, int]] = {}
        for row in found:
            ends[row[0]] = max(row, ends.get(row[0], row))
        still = [row for row in ends.values() if row[2] > 0]
    return limits


def choose_documents(sized: DataFrame, supply: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds ``copies``: how often the mix takes each document.

    ``sized`` has ``doc_id``, ``pattern`` and ``size``; ``supply`` has one row per pattern with its number
    ``group``, ``uses`` (how often all its documents are taken), ``extra`` (words to take once more, from some
    of them) and ``share`` (the part of its words that these are).
    """
    spark = sized.sparkSession
    given = supply.withColumnRenamed("pattern", "__pattern")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 2)
    docs = sized.join(F.broadcast(given), F.col("pattern").eqNullSafe(F.col("__pattern"))).drop("__pattern").withColumn("place", place)
    units = stored(docs.where("size > 0 and extra > 0").groupBy("group", "place").agg(F.sum("size").alias("words")), "mix-units")
    limits = first_fit(units, {r.group: r.extra for r in supply.select("group", "extra").collect()})
    limits = spark.createDataFrame(limits, "group long, place long, limit long").groupBy("group").agg(F.collect_list(F.struct("place", "limit")).alias("limits"), F.max("limit").alias("extra"))
    fits = F.forall("limits", lambda x: (F.col("place") < x["place"]) | (F.col("words") <= x["limit"]))
    units = units.join(F.broadcast(limits), "group").select("group", "place", "words", "extra", fits.alias("more"))
    # What is left is smaller than any unused document; one of less than twice its size still brings the mix nearer.
    gap = units.groupBy("group").agg((F.first("extra") - F.sum(F.when(F.col("more"), F.col("words")).otherwise(0))).alias("gap"))
    fill = units.where("not more").join(F.broadcast(gap), "group").where("words < 2 * gap")
    fill = fill.groupBy("group").agg(F.min(F.struct("words", "place")).alias("fill")).select("group", "fill.place")
    more = units.where("more").select("group", "place").unionByName(fill).withColumn("more", F.lit(1))
    empty = (F.col("size") <= 0) & (F.col("place") < F.col("share") * float(1 << 62))
    docs = docs.join(more, ["group", "place"], "left")
    copies = F.col("uses") + F.when(F.coalesce("size", F.lit(0)) > 0, F.coalesce("more", F.lit(0))).otherwise(empty.cast("int"))
    return docs.select(*sized.columns, copies.cast("int").alias("copies"))


def with_sizes(docs: DataFrame) -> DataFrame:
    """Replaces ``text``, the last column, by its number of words, ``size``."""
    names = docs.columns[:-1]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(word_counts(b.columns[-1]))], [*names, "size"])

    return docs.mapInArrow(count, T.StructType([*docs.schema.fields[:-1], T.StructField("size", T.LongType())]))


def mix_sources(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of each document.

    ``source`` may be text, or an array of the sources a document belongs to.
    """
    spark = docs.sparkSession
    listed = dict(docs.dtypes)["source"].startswith("array")
    pattern = F.array_sort(F.array_distinct("source")) if listed else F.array("source")
    sized = stored(with_sizes(docs.select("doc_id", "source", pattern.alias("pattern"), F.col("text").cast("string"))), "document-sizes")
    rows = sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()
    patterns = {tuple(r.pattern or ()): (r.size, tuple(r.pattern or ())) for r in rows}
    sizes: dict[str | None, int] = {}
    for size, members in patterns.values():
        for s in members:
            sizes[s] = sizes.get(s, 0) + size
    targets = weighted_targets(sizes)
    flow = route_words(patterns, {s: round(t) for s, t in targets.items()})
    supply = []
    for group, r in enumerate(rows):
        size, words = r.size or 0, flow[tuple(r.pattern or ())]
        uses = min(MOST_USES, words // size) if size else 1
        extra = words - uses * size if size else 0
        supply.append((r.pattern, group, uses, extra, extra / size if size else 0.0, [float(size_of) for size_of in (sum(sizes[s] for s in r.pattern or ()), sum(targets[s] for s in r.pattern or ()))]))
    kind = f"pattern {dict(sized.dtypes)['pattern']}, group long, uses int, extra long, share double, sums array<double>"
    given = spark.createDataFrame(supply, kind)
    chosen = choose_documents(sized, given.drop("sums"), seed)
    totals = given.select(F.col("pattern").alias("__pattern"), "sums")
    out = chosen.join(F.broadcast(totals), F.col("pattern").eqNullSafe(F.col("__pattern")))
    return out.select("doc_id", "source", "size", F.col("sums")[0].cast("long").alias("source_size"), F.col("sums")[1].alias("target"), "copies")


def mixed_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: the input's columns, with one row for each time a document is taken."""
    chosen = mix_sources(docs, seed).groupBy("doc_id").agg(F.max("copies").alias("__copies")).where("__copies > 0").withColumnRenamed("doc_id", "__id")
    joined = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("__id")))
    return joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mix = mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
