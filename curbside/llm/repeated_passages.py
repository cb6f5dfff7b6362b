"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of 400 bytes that also starts elsewhere goes.
Sorting all suffixes would take many times the corpus in disk space, so only
sampled positions are compared at first and the rest follows from them:

1. Each string of 400 bytes has an anchor, the smallest hash of the 16-byte
   runs in it. Neighbouring strings mostly share theirs, and equal strings have
   it at the same distance. Runs of strings with one anchor are handled as one.
2. Per run, the part common to all its strings and the whole of what they cover
   are counted over the corpus. A common part seen once rules the run out, which
   settles most of them; a whole seen twice removes it all.
3. Only runs at the edges of repeats stay open; their strings are counted singly.

Counts are aggregates with a partial step in each task, so a passage found in a
third of all documents costs no task more than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.hashing import U64, mixed, prefix_sums, span_hashes
from curbside.llm.tables import passing, read_table, stored

SHORTEST = 400
ANCHOR_BYTES = 16
# Strings whose anchors lie at distances in one range of this width are handled together.
RANGE = 128


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def anchors(sums: np.ndarray) -> np.ndarray:
    """The anchor of each string: the last smallest 16-byte run that fits in it."""
    starts = np.arange(len(sums) - ANCHOR_BYTES)
    hashes = span_hashes(sums, starts, starts + ANCHOR_BYTES)
    order = (hashes & ~U64(0xFFFFFFFF)) | (U64(0xFFFFFFFF) - starts.astype(U64))
    width = SHORTEST - ANCHOR_BYTES + 1
    padded = np.full(-(-len(order) // width) * width, ~U64(0))
    padded[: len(order)] = order
    rows = padded.reshape(-1, width)
    forward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(order) - width + 1
    least = np.minimum(backward[:n], forward[width - 1 : width - 1 + n])
    return (U64(0xFFFFFFFF) - (least & U64(0xFFFFFFFF))).astype(np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(place, first, last, common, whole) of each run of strings."""
    for batch in batches:
        places, columns = [], [[np.zeros(0, np.int64)] * 4]
        for place, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = _bytes(text.as_py())
            if len(data) < SHORTEST:
                continue
            sums = prefix_sums(data)
            anchor = anchors(sums)
            part = (anchor - np.arange(len(anchor))) // RANGE
            first = np.flatnonzero(np.diff(anchor * 8 + part, prepend=-1))
            last = np.append(first[1:], len(anchor)) - 1
            anchor, part = anchor[first], part[first]
            # What every string of this anchor and range of distances must hold.
            common = span_hashes(
                sums, np.maximum(anchor - part * RANGE, 0), np.minimum(anchor - (part + 1) * RANGE + 1 + SHORTEST, len(data))
            )
            whole = mixed(span_hashes(sums, first, last + SHORTEST) ^ (last - first).astype(U64))
            places.append(np.full(len(first), place))
            columns.append([first, last, mixed(common ^ part.astype(U64)).astype(np.int64), whole.astype(np.int64)])
        first, last, common, whole = map(np.concatenate, zip(*columns, strict=True))
        place = np.concatenate(places) if places else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place, pa.int64()), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(common), pa.array(whole)],
            names=["place", "first", "last", "common", "whole"],
        )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(place, at, string, open) of each string of the open runs in a text."""
    for batch in batches:
        for place, text, runs in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            sums = prefix_sums(_bytes(text))
            at = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs])
            still_open = np.repeat([r["alone"] for r in runs], [r["last"] - r["first"] + 1 for r in runs])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), place)), pa.array(at.astype(np.int32)),
                 pa.array(span_hashes(sums, at, at + SHORTEST).astype(np.int64)), pa.array(still_open)],
                names=["place", "at", "string", "alone"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated strings."""
    for batch in batches:
        rows = []
        for key, text, spans in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            data = _bytes(text)
            depth = np.zeros(len(data) + 1, np.int64)
            for span in spans or ():
                depth[span["first"]] += 1
                depth[span["last"] + SHORTEST] -= 1
            gone = np.cumsum(depth)[:-1] > 0
            kept = data[~gone].tobytes()
            n_spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            rows.append((key, len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the bytes of repeated strings.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` and
    ``kept``, the remaining bytes, which may begin or end inside a character.
    Strings are judged on the input, overlapping ones and those of one document
    included, so every copy of a repeated passage goes.

    Null texts count as empty, and texts under 400 bytes stay whole, as do
    tables without rows. Repeated rows are copies like any others. Further
    columns are ignored. Strings are told apart by 64-bit hashes of two
    different spans.
    """
    texts = docs.select(
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("place"),
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).alias("text"),
    )
    with passing(docs.sparkSession) as keep:
        with passing(docs.sparkSession) as briefly:
            runs = briefly(
                texts.select("place", "text").mapInArrow(_runs, "place long, first int, last int, common long, whole long"), "runs"
            )
            # Only one hash of each run is counted here, as most runs share nothing and go.
            # Spark can split a passage of many documents only in a join of written tables.
            counts = runs.groupBy("common").agg(F.count(F.lit(1)).alias("total"))
            commons = briefly(counts.where("total > 1").select("common"), "commons")
            shared = keep(runs.join(commons, "common", "left_semi"), "shared-runs")
        wholes = shared.groupBy("common", "whole").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("place", "first", "last")).alias("one")
        )
        variants = wholes.groupBy("common").agg(F.count(F.lit(1)).alias("variants"))
        repeated = keep(wholes.join(variants, "common"), "repeated")
        removed = shared.join(repeated.where("n > 1").select("common", "whole"), ["common", "whole"], "left_semi").select(
            "place", "first", "last"
        )
        # Where variants differ, one of each is compared string by string. A row that
        # repeats that one adds strings to the count which it holds anyway.
        span = F.struct(F.col("one.first").alias("first"), F.col("one.last").alias("last"), (F.col("n") == 1).alias("alone"))
        open_runs = repeated.where("variants > 1").groupBy(F.col("one.place").alias("place")).agg(F.collect_list(span).alias("runs"))
        strings = keep(
            texts.join(open_runs, "place").select("place", "text", "runs")
            .mapInArrow(_strings, "place long, at int, string long, alone boolean"),
            "strings",
        )
        twice = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
        edges = strings.where("alone").join(twice, "string", "left_semi").select("place", F.col("at").alias("first"), F.col("at").alias("last"))
        spans = stored(
            removed.unionByName(edges).groupBy("place").agg(F.collect_set(F.struct("first", "last")).alias("spans")), "repeated-spans"
        )
    return (
        texts.join(spans, "place", "left").select("doc_id", "text", "spans")
        .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated strings take from each document of the folder."""
    return without_repeats(read_table(spark, data_dir, "documents")).drop("kept")
