"""Short codes for vectors: each vector is cut into parts, each part named by its nearest codebook entry.

The codebooks are learned by repeated assignment and averaging, in whole
numbers, so the result is the same on every run and any partitioning. The
nearest entry of a part is found by intersecting bit masks: per dimension the
entries' coordinates are sorted and carry prefix masks of the entries up to
them, so one lookup at each end of a range gives the mask of the entries in it.
A first candidate's distance is the radius of the ranges; the AND over all
dimensions holds every entry that can be nearer, and only those are measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.tables import read_table, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Larger scaled components are cut to this, so that sums of squares fit 64 bits.
LARGEST = 2**28
MASK_BITS = 64


class NearestEntry:
    """Exact search among the at most 64 entries of one codebook (rows of whole numbers)."""

    def __init__(self, entries: np.ndarray) -> None:
        if len(entries) > MASK_BITS:
            raise ValueError(f"a codebook holds at most {MASK_BITS} entries")
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        none = np.zeros((1, entries.shape[1]), np.uint64)
        self.prefixes = np.concatenate([none, np.bitwise_or.accumulate(bits, axis=0)])
        self.widest = int(np.argmax(np.ptp(entries, axis=0)))
        self.widest_order = order[:, self.widest]

    def _distances(self, points: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        away = points - self.entries[entry]
        return np.einsum("ij,ij->i", away, away)

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Mask of the entries that lie within ``radius`` of each point in every dimension."""
        masks = np.full(len(points), np.iinfo(np.uint64).max, np.uint64)
        for d in range(points.shape[1]):
            low = np.searchsorted(self.coordinates[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self.coordinates[:, d], points[:, d] + radius, "right")
            masks &= self.prefixes[high, d] ^ self.prefixes[low, d]
        return masks

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry, the lower of equally near ones, and its squared distance."""
        along = np.searchsorted(self.coordinates[:, self.widest], points[:, self.widest])
        first = self.widest_order[np.minimum(along, len(self.entries) - 1)]
        least = self._distances(points, first)
        # One more than the root covers its rounding.
        masks = self.candidates(points, np.sqrt(least).astype(np.int64) + 1)
        nearest = first.astype(np.int64)
        for entry in range(len(self.entries)):
            near = np.flatnonzero(masks >> np.uint64(entry) & np.uint64(1))
            distance = self._distances(points[near], entry)
            better = (distance < least[near]) | ((distance == least[near]) & (entry < nearest[near]))
            nearest[near[better]] = entry
            least[near[better]] = distance[better]
        return nearest, least


@dataclass(frozen=True)
class Codebooks:
    """Entries of every part: an array of part, entry and position within the part."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers with commas between them."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes (one index per part) and total squared errors of whole-number vectors."""
        parts, _, width = self.entries.shape
        found = [NearestEntry(e).find(vectors[:, i * width : (i + 1) * width]) for i, e in enumerate(self.entries)]
        return np.stack([f[0] for f in found], axis=1), sum(f[1] for f in found)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The whole-number vectors that the codes stand for."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(len(codes), -1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def scaled_vectors(embeddings: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole numbers, rounded down after scaling.

    Vectors that are null or hold a null, a NaN or an infinity are left out.
    Shorter vectors are filled with zeros to the length of the longest, and
    all to a multiple of ``parts``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("embedding").isNotNull() & finite)
    length = rows.agg(F.max(F.size("embedding"))).first()[0] or parts
    length += -length % parts
    whole = F.transform("embedding", lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    filled = F.slice(F.concat(whole, F.array_repeat(F.lit(0), length)), 1, length)
    return rows.select("vec_id", "label", filled.alias("vector"))


def _improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused ones stay."""
    parts, entries, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0), parts * width)
            codes, _ = books.encode(rows)
            for part in range(parts):
                points = rows[:, part * width : (part + 1) * width]
                for entry in np.unique(codes[:, part]):
                    chosen = points[codes[:, part] == entry]
                    totals[part, entry] += chosen.sum(axis=0)
                    counts[part, entry] += len(chosen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(parts * entries), pa.int32()), pa.array(totals.reshape(-1, width).tolist(), pa.list_(pa.int64())),
             pa.array(counts.ravel())],
            names=["place", "total", "n"],
        )

    partial = vectors.select("vector").mapInArrow(sums, "place int, total array<long>, n long")
    total = F.array(*[F.sum(F.col("total")[i]) for i in range(width)])
    better = books.entries.copy().reshape(-1, width)
    for place, sums_, n in partial.groupBy("place").agg(total, F.sum("n")).collect():
        if n:
            better[place] = [s // n for s in sums_]
    return Codebooks(better.reshape(books.entries.shape))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks of :func:`scaled_vectors`, started from the vectors with the smallest ids.

    Every round reads all vectors; what reaches the driver is one sum per
    codebook entry. Fewer vectors than ``entries`` give smaller codebooks.
    """
    first = [r.vector for r in vectors.orderBy("vec_id", "vector").limit(entries).collect()]
    start = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = Codebooks(start)
    for _ in range(rounds):
        books = _improved(vectors, books)
    return books


def coded_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hexadecimal digits per part) and squared ``error``."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(2), books.entries.shape[0] * books.entries.shape[2])
                codes, errors = books.encode(rows)
                texts = [row.tobytes().hex() for row in codes.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(errors)],
                    names=["vec_id", "label", "code", "error"],
                )

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    return vectors.select("vec_id", "label", "vector").mapInArrow(code, schema)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable row of ``embeddings``, with the errors summed per label.

    ``codebooks_sha256`` tells which codebooks the codes belong to.
    """
    vectors = stored(scaled_vectors(read_table(spark, data_dir, "embeddings")), "scaled-vectors")
    if vectors.isEmpty():
        return spark.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        )
    books = fit_codebooks(vectors)
    coded = stored(coded_vectors(vectors, books), "vector-codes")
    # Written first, so that Spark knows its size and sends it to the tasks only if small.
    totals = stored(coded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
