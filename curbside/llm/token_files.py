"""Token ids of documents in compact binary files.

Documents are tokenised and their ids written as canonical Huffman codes of
limited length, built from the counts of all ids. A file row holds one
document as a stream of its own, with the bit offset of every 256th id, so
readers decode any block of any document with two table look-ups per id.

Rows stand in ascending order of document id. ``codebook`` beside them lists
the code length of each id, from which the codes follow.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.tables import limit_batches, read_table, stored
from curbside.session import checkpoint_root

TOKENIZER_CONF = "spark.curbside.tokenizer.dir"
TOKENIZER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 256
LONGEST_CODE = 20
# Words whose ids a worker remembers, and texts handled at once, in bytes.
REMEMBERED_WORDS = 500_000
SLICE_BYTES = 4_000_000
# First character behind the Latin letters that lower-casing changes one by one.
LATIN_END = 0x250


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge)."""
    if len(counts) == 1:
        return np.ones(1, np.int64)
    if len(counts) > 1 << longest:
        raise ValueError(f"{len(counts)} ids need codes longer than {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(float)
    levels, packages = [], np.zeros(0)
    for _ in range(longest):
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(leaves))
        both = both[rank]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, wanted = np.zeros(len(counts), np.int64), 2 * len(counts) - 2
    for is_leaf in reversed(levels):
        taken = int(is_leaf[:wanted].sum())
        lengths[:taken] += 1
        wanted = 2 * (wanted - taken)
    out = np.empty_like(lengths)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes: shorter codes first, equal lengths in order of id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order].astype(np.int64)
        self.width = int(lengths.max())
        steps = np.int64(1) << (self.width - lengths)
        starts = np.cumsum(steps) - steps
        self.codes = np.zeros(int(ids.max()) + 1, np.int64)
        self.lengths = np.zeros(int(ids.max()) + 1, np.int64)
        self.codes[ids], self.lengths[ids] = starts >> (self.width - lengths), lengths
        # The id and code length that each possible run of ``width`` bits begins with.
        self.first = np.zeros(1 << self.width, np.uint32)
        self.first[: steps.sum()] = np.repeat(ids, steps)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` and the bit offset of each block."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        offsets = ends - lengths
        shifted = self.codes[ids] << (32 - lengths - (offsets & 7))
        out = np.zeros(int(ends[-1] + 7) // 8 + 4)
        for k in range(4):  # codes never share a bit, so bytes add up
            out += np.bincount((offsets >> 3) + k, weights=(shifted >> (24 - 8 * k)) & 255, minlength=len(out))
        return out[:-4].astype(np.uint8).tobytes(), offsets[::BLOCK_IDS].astype(np.int32)

    def decode(self, streams: list[bytes], counts: np.ndarray, offsets: list[np.ndarray]) -> np.ndarray:
        """The ids of several documents, all their blocks side by side."""
        data = np.frombuffer(b"".join(streams) + bytes(8), np.uint8).astype(np.uint32)
        windows = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        sizes = np.array([len(s) for s in streams])
        blocks = np.array([len(o) for o in offsets])
        at = np.repeat((np.cumsum(sizes) - sizes) * 8, blocks) + np.concatenate(offsets)
        first = np.concatenate([np.arange(n) for n in blocks]) * BLOCK_IDS
        left = np.minimum(np.repeat(counts, blocks) - first, BLOCK_IDS)
        out = np.zeros((len(at), BLOCK_IDS), np.uint32)
        last = len(windows) * 8 - 1
        for i in range(int(left.max())):
            bits = windows[at >> 3] >> (32 - self.width - (at & 7)).astype(np.uint32) & np.uint32((1 << self.width) - 1)
            out[:, i] = self.first[bits]
            at = np.minimum(at + self.lengths[out[:, i]], last)
        return out[np.arange(BLOCK_IDS) < left[:, None]]


class WordTokenizer:
    """Ids of whole texts, word by word, for tokenizers that drop white space.

    Such a tokenizer never joins what stands on both sides of a blank, so each
    word between blanks has ids of its own, which repeat wherever it does. Latin
    letters are a single piece, and so are the signs behind them. The letters go
    straight to the merge model, in lower case and once for all words that hold
    them; other words take the long way.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # Two bytes hold the ids of most vocabularies and halve what is written and shuffled.
        self.id_type = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.known: dict[str, bytes] = {}
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: as_bytes(chr(c))[0][0] for c in range(0x80, LATIN_END) if chr(c).isalpha()}
        # Some capitals become two characters, or a letter beyond the Latin ones, in lower case.
        self.direct = {*ascii_letters, *(chr(c) for c in self.letters if self.letters.keys() >= {*map(ord, chr(c).lower())})}
        self.plain = f"^(?P<body>[{''.join(sorted(self.direct))}]+)(?P<signs>[{re.escape(punctuation)}]*)$"

    def long_way(self, words: list[str]) -> Iterator[bytes]:
        for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False):
            yield array(self.id_type.char, x.ids).tobytes()

    def letters_only(self, words: list[str]) -> Iterator[bytes]:
        for word in words:
            tokens = self.model.tokenize(word if word.isascii() else word.translate(self.letters))
            yield array(self.id_type.char, [x.id for x in tokens]).tobytes()

    def ids_of_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word, as bytes."""
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = set(distinct).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = set(distinct)
        plain = [word for word in new if word and self.direct.issuperset(word)]
        rest = [*new.difference(plain)]
        self.known.update(zip(plain, self.letters_only(plain), strict=True))
        self.known.update(zip(rest, self.long_way(rest), strict=True))
        return pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(words.indices)

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.values.dictionary_encode()
        body, signs = pc.extract_regex(words.dictionary, self.plain).flatten()
        each = pc.binary_join_element_wise(
            self.ids_of_words(pc.coalesce(pc.utf8_lower(body), words.dictionary)),
            self.ids_of_words(pc.fill_null(signs, "")),
            pa.scalar(b"", pa.large_binary()),
        ).take(words.indices)
        _, stops, data = each.buffers()
        stops = np.frombuffer(stops, np.int64)[split.offsets.to_numpy()] // self.id_type.itemsize
        every = np.frombuffer(data or b"", self.id_type)
        return [every[start:stop] for start, stop in zip(stops, stops[1:])]

    def forget(self) -> None:
        """Gives back the memory of the words met so far, and what Arrow holds in reserve."""
        self.known = {}
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, whatever number of tasks it runs."""
    return WordTokenizer(definition)


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows, about ``SLICE_BYTES`` of ``column`` at a time."""
    start, size = 0, 0
    for i, length in enumerate(pc.binary_length(batch.column(column)).to_pylist(), 1):
        size += length
        if size >= SLICE_BYTES or i == batch.num_rows:
            yield batch.slice(start, i - start)
            start, size = i, 0


def tokenized(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``doc_id``, ``ids``): each text's ids and the end id, in the tokenizer's ``id_type``."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        end = np.array([END_ID], tokenizer.id_type).tobytes()
        try:
            for batch in (part for whole in batches for part in _slices(whole, 1)):
                ids = [x.tobytes() + end for x in tokenizer.ids(batch.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])
        finally:  # the worker may live on for other work
            tokenizer.forget()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary")


def _id_counts(id_type: np.dtype):
    """How often each id occurs in a task's documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), id_type), minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        ids = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(totals[ids], pa.int64())], names=["id", "n"])

    return count


def write_token_files(tokens: DataFrame, path: str, id_type: np.dtype) -> None:
    """Writes (``doc_id``, ``ids``) rows as Huffman-coded token files at ``path``.

    ``ids`` holds integers of ``id_type``. ``tokens`` is read three times, so
    it should be a written table. The codebook has one entry per id in use, at
    most the size of the vocabulary.
    """
    spark = tokens.sparkSession
    counts = tokens.select("ids").mapInArrow(_id_counts(id_type), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    ids = counts["id"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64)) if len(ids) else ids
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(ids, lengths, strict=True)], "id long, bits int").coalesce(1).write.parquet(
        f"{path}/codebook"
    )
    shared = spark.sparkContext.broadcast((ids, lengths))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, before = None, 0
        for batch in (part for whole in batches for part in _slices(whole, whole.schema.get_field_index("ids"))):
            book = book or Codebook(*shared.value)
            rows = [np.frombuffer(x.as_py(), id_type) for x in batch.column("ids")]
            sizes = np.array([len(x) for x in rows], np.int64)
            bits, blocks = zip(*map(book.encode, rows), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), pa.array(before + np.cumsum(sizes) - sizes, pa.int64()), batch.column("doc_id"),
                 pa.array(sizes, pa.int64()), pa.array([b.tobytes() for b in blocks], pa.binary()), pa.array(bits, pa.binary())],
                names=["part", "before", "doc_id", "n_tokens", "blocks", "bits"],
            )
            before += int(sizes.sum())

    ordered = tokens.orderBy("doc_id", F.xxhash64("ids")).withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(encode, "part int, before long, doc_id long, n_tokens long, blocks binary, bits binary").write.parquet(
        f"{path}/documents"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(``doc_id``, ``start``, ``n_tokens``, ``ids``) of all documents at ``path``.

    ``start`` counts the ids of all documents before. ``ids`` holds 32-bit
    little-endian integers.
    """
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    shared = spark.sparkContext.broadcast((book["id"].to_numpy(np.int64), book["bits"].to_numpy(np.int64)))
    rows = spark.read.parquet(f"{path}/documents")
    parts = sorted(rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    starts, before = [], 0
    for part, n in parts:
        starts.append((part, before))
        before += n
    offsets = F.broadcast(spark.createDataFrame(starts, "part int, part_start long"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = None
        for whole in batches:
            book = book or Codebook(*shared.value)
            step = max(1, SLICE_BYTES // (whole.column("bits").nbytes // max(1, whole.num_rows) + 1))
            for batch in (whole.slice(i, step) for i in range(0, whole.num_rows, step)):
                sizes = batch.column("n_tokens").to_numpy()
                blocks = [np.frombuffer(b, np.int32) for b in batch.column("blocks").to_pylist()]
                ids = np.split(book.decode(batch.column("bits").to_pylist(), sizes, blocks), np.cumsum(sizes)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array([x.tobytes() for x in ids], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = rows.join(offsets, "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "blocks", "bits")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def tokenizer_definition(spark: SparkSession) -> str:
    """The tokenizer file, from the folder the session or the environment names."""
    folder = spark.conf.get(TOKENIZER_CONF, None) or os.environ.get(TOKENIZER_VARIABLE)
    if not folder:
        raise RuntimeError(f"set {TOKENIZER_CONF} or {TOKENIZER_VARIABLE} to the folder holding {TOKENIZER_FILE}")
    with open(f"{folder}/{TOKENIZER_FILE}", encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame) -> DataFrame:
    """Writes the documents as token files and describes what the files hold.

    Returns per row ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``
    (unsigned, over 32-bit little-endian ids), all read back from the files.
    Null and empty texts have the end id alone. Rows repeating an id follow one
    another in order of their ids; null ids come first. An empty table gives
    an empty result. Further columns are ignored.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/llm-token-files-{uuid.uuid4().hex}"
    definition = tokenizer_definition(spark)
    write_token_files(stored(tokenized(docs, definition), "tokens"), path, word_tokenizer(definition).id_type)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the folder as token files, described per document."""
    return token_digests(read_table(spark, data_dir, "documents"))
