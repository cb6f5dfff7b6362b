"""Near duplicates by weighted MinHash signatures of word shingles.

A text is a bag of five-word shingles with their counts. Its signature comes
from BagMinHash: each shingle runs Poisson processes over doubling ranges of
its count (1, 2, 3-4, 5-8, ...), every point of which falls on a random
signature place and counts where it lies within the shingle's own count. Each
place keeps its earliest point, and points are drawn in time order only until
every place has one, so a long text costs little more than reading it. Two
signatures agree in a place with the weighted Jaccard similarity of the bags.

Signatures are cut into bands. Texts that share a band are compared on their
true shingle counts, and links of at least the wanted similarity form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.components import components
from curbside.llm.hashing import U64, mixed, overlap, shingles
from curbside.llm.tables import limit_batches, read_table, small, stored

SIMILARITY = 0.8
# 24 bands of 4: a pair at similarity 0.8 shares no band in 3 of a million cases.
BANDS = 24
BAND_PLACES = 4
PLACES = BANDS * BAND_PLACES
# Pairs whose signatures agree in a smaller share of places lie below the
# similarity by about five standard errors and aren't compared.
LEAST_AGREEMENT = 0.6
# In bands shared by up to this many texts, all pairs are compared. In larger
# ones each text is first compared with two leaders, which joins most of them;
# what stays outside the band's main group is then matched by its rarest shingles.
PAIRED_MEMBERS = 16


def _points(seed: np.ndarray, rate: np.ndarray, low: np.ndarray, top: np.ndarray, horizon: float):
    """(place, time, label) of the points up to ``horizon`` that count."""
    now, drawn, found = np.zeros(len(seed)), 0, []
    while len(seed):
        block = max(1, 7 * PLACES // len(seed))
        turns = np.arange(drawn, drawn + block, dtype=U64) * U64(0x9E3779B97F4A7C15)
        draw = mixed(seed[:, None] + turns)
        label = mixed(draw ^ U64(0x5851F42D4C957F2D))
        gaps = -np.log(((draw >> U64(11)).astype(float) + 0.5) / 2**53) / rate[:, None]
        time = now[:, None] + np.cumsum(gaps, axis=1)
        count = low[:, None] + (label >> U64(32)).astype(float) / 2**32 * rate[:, None]
        keep = (time <= horizon) & (count < top[:, None])
        found.append((label[keep], time[keep]))
        going = time[:, -1] <= horizon
        seed, rate, low, top, now, drawn = seed[going], rate[going], low[going], top[going], time[going, -1], drawn + block
    label, time = map(np.concatenate, zip(*found, strict=True))
    return (label % U64(PLACES)).astype(np.int64), time, label


def signature(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The signature of a bag: a 32-bit label of the earliest point per place."""
    # One process per shingle and doubling range (low, low + width] of counts.
    parts = []
    low, width = 0, 1
    while len(values):
        parts.append((mixed(values ^ U64(low)), np.full(len(values), float(width)), np.full(len(values), low), counts))
        low, width = low + width, low + width
        values, counts = values[counts > low], counts[counts > low]
    processes = [np.concatenate(column) for column in zip(*parts, strict=True)]
    horizon = PLACES * (np.log(PLACES) + 2) / processes[1].sum()
    while True:
        place, time, label = _points(*processes, horizon)
        order = np.argsort(-time)
        labels, filled = np.zeros(PLACES, U64), np.zeros(PLACES, bool)
        labels[place[order]] = label[order]  # the last, earliest point stays
        filled[place] = True
        if filled.all():
            return (mixed(labels) >> U64(32)).astype(np.uint32)
        horizon *= 2


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, bag, signature, bands) of texts with words."""
    for batch in batches:
        ids, bags, signatures, bands = [], [], [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            values, counts = shingles(text.as_py())
            if key is None or not len(values):
                continue
            places = signature(values, counts)
            keys = np.zeros(BANDS, U64)
            for column in places.reshape(BANDS, BAND_PLACES).T:
                keys = mixed(keys ^ column.astype(U64))
            ids.append(key)
            bags.append(int(mixed(values * U64(2) + mixed(counts.astype(U64))).sum(dtype=U64).astype(np.int64)))
            signatures.append(places.tobytes())
            bands.append(keys.astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(bags, pa.int64()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["id", "bag", "signature", "bands"],
        )


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose signatures agree in enough places."""
    for batch in batches:
        left, right = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, PLACES) for c in ("left", "right")
        )
        keep = (left == right).mean(axis=1) >= LEAST_AGREEMENT
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep))


def _similar(least: float):
    """Keeps the pairs whose bags of shingles overlap enough."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_text, last_bag = None, None
        for batch in batches:
            kept = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                left = left.as_py()
                if left != last_text:
                    last_text, last_bag = left, shingles(left)
                kept.append(overlap(last_bag, shingles(right.as_py())) >= least)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(
                pa.array(kept, pa.bool_())
            )

    return keep


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair of different ids once, the smaller id first."""
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _band_members(signed: DataFrame) -> DataFrame:
    """(band, key, members, id) of the texts that share a band with others."""
    bands = signed.select("id", F.posexplode("bands").alias("band", "key"))
    groups = bands.groupBy("band", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return stored(bands.join(groups, ["band", "key"]), "bands")


def _first_pairs(members: DataFrame) -> DataFrame:
    """All pairs of small bands, and each text of a large band with its two leaders.

    One leader is drawn; the other is the text that meets most others over all
    its bands, as an original does among copies that each differ from it.
    """
    met = members.groupBy("id").agg(F.sum("members").alias("met"))
    large = members.where(F.col("members") > PAIRED_MEMBERS).select("band", "key", "id")
    leaders = large.join(met, "id").groupBy("band", "key").agg(
        F.min(F.struct(F.xxhash64("id", "band").alias("draw"), "id"))["id"].alias("drawn"),
        F.max(F.struct("met", "id"))["id"].alias("central"),
    )
    led = large.join(leaders, ["band", "key"]).select(F.explode(F.array("drawn", "central")).alias("a"), F.col("id").alias("b"))
    few = members.where(F.col("members") <= PAIRED_MEMBERS)
    paired = few.select("band", "key", F.col("id").alias("a")).join(few.select("band", "key", F.col("id").alias("b")), ["band", "key"])
    return _ordered(led.unionByName(paired.where("a < b").select("a", "b")))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n, token) of each shingle of a text; the copies of one are told apart."""
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            values, counts = shingles(text.as_py())
            turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            token = mixed(np.repeat(values, counts) ^ mixed(turn.astype(U64))).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(token), key)), pa.array(np.full(len(token), len(token), np.int64)), pa.array(token)],
                names=["id", "n", "token"],
            )


def _left_pairs(members: DataFrame, grouped: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of large bands that could still join two groups.

    Links inside a group change nothing, so only texts outside the largest
    group of a large band are compared, with texts of other groups. Of two
    similar texts with m and n shingles, at least s / (1 + s) * (m + n) are
    common. With the rarest first, the texts therefore share one among their
    first few, and pairs are only made where they do. A text that differs
    much from the band's common wording starts with shingles of its own.
    """
    large = members.where(F.col("members") > PAIRED_MEMBERS).select("band", "key", "id")
    placed = large.join(grouped, "id", "left").select(
        "band", "key", "id", F.coalesce("component", "id").alias("component")
    )
    main = (
        placed.groupBy("band", "key", "component").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("band", "key")
        .agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1")
    )
    open_texts = stored(
        placed.join(main, ["band", "key"]).groupBy("id", "component").agg(F.max(F.expr("component <> main")).alias("outside")),
        "open-texts",
    )
    tokens = stored(
        texts.join(small(open_texts.select("id")), "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_tokens, "id long, n long, token long"),
        "tokens",
    )
    # Shingles of one text only can't be shared, but they fill its first places.
    found_in = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("texts"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("texts", "token"))
    first = stored(
        tokens.join(found_in, "token").withColumn("place", place)
        .where((F.col("texts") > 1) & (F.col("place") <= F.floor((1 - similarity) * F.col("n") + 1e-6) + 1))
        .join(open_texts, "id"),
        "first-tokens",
    )
    a = first.where("outside").select("token", *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "place", "component")])
    b = first.select("token", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "place", "component")])
    common = F.ceil(similarity / (1 + similarity) * (F.col("n_a") + F.col("n_b")) - 1e-6)
    near = (
        (a["token"] == b["token"])
        & (F.col("component_a") != F.col("component_b"))
        & (F.col("place_a") <= F.col("n_a") - common + 1)
        & (F.col("place_b") <= F.col("n_b") - common + 1)
    )
    return _ordered(a.join(b, near).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))


def _links(pairs: DataFrame, signs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts are similar: by signature first, then by their shingles."""
    close = stored(
        pairs.join(signs.select(F.col("id").alias("a"), F.col("signature").alias("left")), "a")
        .join(signs.select(F.col("id").alias("b"), F.col("signature").alias("right")), "b")
        .mapInArrow(_agreeing, "a long, b long"),
        "pairs",
    )
    involved = stored(close.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "involved")
    needed = stored(texts.join(small(involved), "id", "left_semi").dropDuplicates(["id"]), "texts")
    return (
        close.join(needed.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
        .join(needed.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
        .mapInArrow(_similar(similarity), "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """(``doc_id``, ``class_id``): documents joined by chains of near-equal texts.

    ``class_id`` is the smallest id of the group. Texts with the same words in
    the same counts of shingles are one node, so thousands of copies cost no
    more than one. Null texts and texts without words are groups of their own,
    as are rows with a null id, which keep a null class. Rows repeating an id
    are one document. Further columns are ignored; an empty table gives an
    empty result.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(
        texts.mapInArrow(_signatures, "id long, bag long, signature binary, bands array<long>"), "signatures"
    )
    nodes = signed.groupBy("bag").agg(F.min("id").alias("node"))
    single = signed.join(nodes.select(F.col("node").alias("id"), "bag"), ["id", "bag"], "left_semi")
    members = _band_members(single.dropDuplicates(["id"]))
    signs = single.select("id", "signature")
    grouped = components(_links(_first_pairs(members), signs, texts, similarity))
    left = stored(_links(_left_pairs(members, grouped, texts, similarity), signs, texts, similarity), "left-links")
    if not left.isEmpty():
        known = grouped.select(F.col("id").alias("a"), F.col("component").alias("b"))
        grouped = components(known.unionByName(left))
    of_bag = nodes.join(grouped.withColumnRenamed("id", "node"), "node", "left").select(
        "bag", F.coalesce("component", "node").alias("class_id")
    )
    classes = signed.select("id", "bag").join(of_bag, "bag").groupBy("id").agg(F.min("class_id").alias("class_id"))
    return (
        texts.select("id")
        .join(classes, "id", "left")
        .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of the folder."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
