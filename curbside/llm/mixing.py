"""Mixing overlapping sources to target weights by a minimum-cost flow.

Documents are first summed by the set of sources they belong to. A flow then
routes the words of these few sets to the quotas of the sources, where a
second and a third copy of a document cost more than a first. What a set has
to give is drawn from its documents in an order fixed by a seed.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.tables import read_table, stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 17
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
# Documents per bucket of the drawing order, and most buckets per set of sources.
BUCKET_DOCUMENTS = 1_000
MOST_BUCKETS = 65_536


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> dict[str | None, float]:
    """Words wanted from each source: all words shared by weight.

    Weights repeat over the sources in code-point order, null last. No source
    gives more than ``most`` times its size; what that leaves over is shared
    again among the rest.
    """
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-8", "surrogatepass")))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = float(sum(sizes.values())), set(names)
    while open_names:
        unit = left / sum(weight[n] for n in open_names)
        full = {n for n in open_names if weight[n] * unit > most * sizes[n]}
        for name in full or open_names:
            targets[name] = float(most * sizes[name]) if full else weight[name] * unit
        left -= sum(targets[n] for n in full)
        open_names -= full or open_names
    return targets


def route(sets: list[tuple[tuple, int]], targets: dict, most: int = MOST_COPIES) -> list[int]:
    """Words each set of sources gives, so that the sources' targets are met.

    A minimum-cost flow by shortest augmenting paths. The k-th copy of a
    set's documents costs k per word, so repeats are spread evenly.
    """
    arcs: list[list[int]] = []  # from, to, capacity left, cost; its reverse follows
    out = defaultdict(list)

    def arc(a, b, capacity: int, cost: int) -> int:
        for x, y, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(arcs))
            arcs.append([x, y, room, price])
        return len(arcs) - 2

    given = []
    for i, (sources, size) in enumerate(sets):
        given.append([arc("from", i, size, copy + 1) for copy in range(most)])
        for source in sources:
            arc(i, ("source", source), most * size, 0)
    for source, target in targets.items():
        arc(("source", source), "to", round(target), 0)
    while True:
        cost, came, queue = {"from": 0}, {}, ["from"]
        while queue:
            for x in queue.copy():
                queue.remove(x)
                for e in out[x]:
                    _, y, room, price = arcs[e]
                    if room and cost[x] + price < cost.get(y, float("inf")):
                        cost[y], came[y] = cost[x] + price, e
                        if y not in queue:
                            queue.append(y)
        if "to" not in cost:
            return [sum(arcs[e + 1][2] for e in copies) for copies in given]
        path, node = [], "to"
        while node != "from":
            path.append(came[node])
            node = arcs[came[node]][0]
        amount = min(arcs[e][2] for e in path)
        for e in path:
            arcs[e][2] -= amount
            arcs[e ^ 1][2] += amount


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Gives documents one more copy, in drawing order, while they fit in ``room``."""
    rows = rows.sort_values(["draw", "doc_id", "size"], kind="stable")
    left, extra = int(rows["room"].iloc[0]) if len(rows) else 0, []
    for size in rows["size"]:
        extra.append(int(size <= left))
        left -= size * extra[-1]
    # Exchanges a drawn document for a longer one while that fills the rest better.
    taken, sizes = np.array(extra, bool), rows["size"].to_numpy()
    while left > 0 and taken.any() and not taken.all():
        spare, drawn = np.flatnonzero(~taken), np.flatnonzero(taken)
        spare = spare[np.argsort(sizes[spare], kind="stable")]
        best = np.searchsorted(sizes[spare], sizes[drawn] + left, side="right") - 1
        gains = np.where(best >= 0, sizes[spare[best]] - sizes[drawn], 0)
        if gains.max() <= 0:
            break
        out = int(gains.argmax())
        taken[drawn[out]], taken[spare[best[out]]] = False, True
        left -= int(gains[out])
    extra = taken.astype(int)
    return rows.assign(copies=rows["copies"] + extra, extra=extra)[["doc_id", "size", "source_key", "copies", "extra"]]


def _drawn_buckets(placed: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Which buckets of each set are taken whole, and those fitted document by document.

    Buckets are taken in order as long as they fit. The documents of one that
    doesn't fit are fitted singly, and what room they leave goes to the buckets
    behind, so one very long document cannot keep a set short of its quota.
    Returns (``set``, ``bucket``, ``taken``), where ``taken`` is 1 for whole
    buckets and -1 for fitted ones, and the rows of the fitted ones.
    """
    spark = placed.sparkSession
    buckets = (
        placed.where("size > 0 and rest > 0").groupBy("set", "bucket")
        .agg(F.sum("size").alias("words"), F.min("size").alias("least"), F.first("rest").alias("rest")).toPandas()
    )
    waiting, room = {}, {}
    for key, rows in buckets.sort_values("bucket").groupby("set"):
        waiting[key] = iter([*zip(rows["bucket"].tolist(), rows["words"].tolist(), rows["least"].tolist(), strict=True)])
        room[key] = int(rows["rest"].iloc[0])
    taken, fitted = [], []
    while True:
        edges = []
        for key, behind in waiting.items():
            for bucket, words, least in behind if room[key] else ():
                if words <= room[key]:
                    taken.append((key, bucket, 1))
                    room[key] -= words
                elif least <= room[key]:
                    edges.append((key, bucket, room[key]))
                    break
        if not edges:
            return spark.createDataFrame(taken, "set string, bucket long, taken int"), fitted
        taken += [(key, bucket, -1) for key, bucket, _ in edges]
        edge = F.broadcast(spark.createDataFrame(edges, "set string, bucket long, room long"))
        rows = placed.join(edge, ["set", "bucket"])
        filled = stored(
            rows.groupBy("set").applyInPandas(_fill, "doc_id long, size long, source_key array<string>, copies int, extra int"), "fitted"
        )
        used = filled.groupBy(F.to_json("source_key").alias("set")).agg(F.sum(F.col("size") * F.col("extra")).alias("words"))
        for row in used.collect():
            room[row["set"]] -= row["words"]
        fitted.append(filled.drop("extra"))


def mixed_sources(
    docs: DataFrame, sources: str = "sources", id_column: str = "doc_id", text_column: str = "text", seed: int = SEED
) -> DataFrame:
    """How often each document enters the mix.

    ``sources`` names an array column: all sources a document belongs to.
    Returns ``doc_id``, ``size`` (its words), ``source_key`` (its sources,
    sorted), ``copies`` (0 to 3), and the maps ``source_sizes`` and
    ``targets`` of its sources.

    Sizes count runs of characters other than blanks; a null text has none,
    and documents without words are never taken. A null or empty array means
    the null source. Which documents are drawn depends on the seed, the id and
    the size alone, so reruns agree; rows repeating an id are drawn together,
    or, at the edge of a quota, one by one. The number of distinct sets of
    sources must suit one machine's memory.
    """
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(text_column), F.lit("")), BETWEEN_WORDS), "")).cast("long")
    own = F.coalesce(F.col(sources), F.array(F.lit(None).cast("string")))
    key = F.array_sort(F.array_distinct(F.when(F.size(own) == 0, F.array(F.lit(None).cast("string"))).otherwise(own)))
    rows = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            words.alias("size"),
            key.alias("source_key"),
            F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1 << 40)).alias("draw"),
        ),
        "sizes",
    )
    spark = docs.sparkSession
    sets = [
        (tuple(r.source_key), r["size"], r.n)
        for r in rows.groupBy("source_key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    ]
    sizes: dict[str | None, int] = defaultdict(int)
    for names, size, _ in sets:
        for name in names:
            sizes[name] += size
    targets = source_targets(sizes)
    sets.sort(key=lambda s: [(n is None, n or "") for n in s[0]])
    given = route([(names, size) for names, size, _ in sets], targets)
    plan = []
    for (names, size, n), words_given in zip(sets, given, strict=True):
        copies, rest = divmod(words_given, size) if size else (0, 0)
        plan.append((
            list(names), int(copies), int(rest), max(1, min(MOST_BUCKETS, n // BUCKET_DOCUMENTS)),
            [sizes[x] for x in names], [targets[x] for x in names],
        ))
    quotas = F.broadcast(
        spark.createDataFrame(
            plan, "source_key array<string>, copies int, rest long, buckets long, source_sizes array<long>, targets array<double>"
        )
    )
    # Arrays holding nulls never compare as equal, so sets are joined by their JSON text.
    name = F.to_json("source_key")
    quotas = quotas.withColumn("set", name).drop("source_key")
    placed = rows.withColumn("set", name).join(quotas, "set").withColumn(
        "bucket", F.floor(F.col("draw") * F.col("buckets") / F.lit(float(1 << 40)))
    )
    whole, fitted = _drawn_buckets(placed)
    decided = placed.join(F.broadcast(whole), ["set", "bucket"], "left")
    plain = decided.where(F.coalesce("taken", F.lit(0)) >= 0).select(
        "doc_id", "size", "source_key", (F.col("copies") + F.coalesce("taken", F.lit(0))).alias("copies"), "set"
    )
    for part in fitted:
        plain = plain.unionByName(part.withColumn("set", name))
    return (
        plain
        .withColumn("copies", F.when(F.col("size") > 0, F.col("copies")).otherwise(0))
        .join(quotas.select("set", "source_sizes", "targets"), "set")
        .drop("set")
    )


def single_source(docs: DataFrame) -> DataFrame:
    """Id, text and an array holding the one source of each document."""
    return docs.select("doc_id", "text", F.array("source").alias("sources"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents of the folder.

    Returns ``doc_id``, ``size``, ``source_size`` and ``target`` (words of its
    source and wanted from it) and ``taken`` (words of it in the mix).
    """
    mix = mixed_sources(single_source(read_table(spark, data_dir, "documents")))
    return mix.select(
        "doc_id",
        "size",
        F.col("source_sizes")[0].alias("source_size"),
        F.col("targets")[0].alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
    )
