"""Quality rules for documents, and a line model that tells content from boilerplate.

A linear-chain conditional random field labels the lines of a text together:
what a line looks like speaks for content or boilerplate, and so do the lines
around it. A document is kept if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.hashing import BASE, mixed, prefix_sums, span_hashes
from curbside.llm.tables import read_table

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5
LEAST_CONTENT = 0.5
TRAINING_DOCUMENTS = 5000
# Longer training documents are learned from in stretches of this many lines.
STRETCH = 64
BOILERPLATE, CONTENT = 0, 1


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SPACE = _members(b" \t\n\v\f\r")
INSIDE_CHARACTER = _members(bytes(range(0x80, 0xC0)))
SYMBOLS = _members(b"#*$%&|<>")
CAPITALS = _members(bytes(range(ord("A"), ord("Z") + 1)))
DIGITS = _members(b"0123456789")
MARKS = _members(b"!?.,;:")
LOUD_MARKS = _members(b"!?")
FEATURES = 9


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Number of words that stand in a run of ``window`` words found more than once; takes word hashes."""
    n_runs = len(words) - window + 1
    if n_runs < 2:
        return 0
    runs = np.zeros(n_runs, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(BASE) + words[i : i + n_runs]
    order = np.argsort(mixed(runs))
    same = np.diff(runs[order]) == 0
    if not same.any():
        return 0
    again = np.concatenate([order[:-1][same], order[1:][same]])
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[again + i] = True
    return int(covered.sum())


@dataclass
class LineFacts:
    """Counts over a text, and one row of features per line that holds a word."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    line_words: np.ndarray
    features: np.ndarray


def line_facts(text: bytes) -> LineFacts:
    """Reads a whole UTF-8 text. Words are what stands between ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return LineFacts(0, 0, 0, 0, 0, np.zeros(0, np.int64), np.zeros((0, FEATURES)))
    starts = np.concatenate([[0], np.flatnonzero(data[:-1] == ord("\n")) + 1])

    def per_line(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, starts, dtype=np.int64)

    written = ~SPACE[data]
    begins = written.copy()
    begins[1:] &= ~written[:-1]
    words, characters = per_line(begins), per_line(written & ~INSIDE_CHARACTER[data])
    symbols = per_line(SYMBOLS[data])
    seen: set[bytes] = set()
    again = np.zeros(len(starts), bool)
    different = np.zeros(len(starts))
    for i, line in enumerate(text.split(b"\n")[: len(starts)]):
        if words[i]:
            different[i] = len(set(line.split()))
            again[i] = line in seen
            seen.add(line)
    used = words > 0
    length = np.maximum(characters, 1)
    features = np.stack(
        [
            np.log1p(words),
            length / np.maximum(words, 1) / 10,
            symbols / length,
            per_line(CAPITALS[data]) / length,
            per_line(DIGITS[data]) / length,
            per_line(MARKS[data]) / np.maximum(words, 1),
            per_line(LOUD_MARKS[data]) / np.maximum(words, 1),
            different / np.maximum(words, 1),
            again,
        ],
        axis=1,
    )[used]
    ends = written.copy()
    ends[:-1] &= ~written[1:]
    hashes = span_hashes(prefix_sums(data), np.flatnonzero(begins), np.flatnonzero(ends) + 1)
    return LineFacts(
        int(words.sum()), int(characters.sum()), int(symbols.sum()), int(again.sum()),
        repeated_words(hashes), words[used], features,
    )


@dataclass(frozen=True)
class LineModel:
    """Scores of a chain of lines: per feature and label, and per pair of neighbouring labels."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def line_scores(self, features: np.ndarray) -> np.ndarray:
        """Scores of both labels for each line; boilerplate is the zero point."""
        scaled = (features - self.centre) / self.spread
        return np.stack([np.zeros(len(features)), scaled @ self.weights[:-1] + self.weights[-1]], axis=1)

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of all lines together (Viterbi); content wins ties."""
        (a, b), (c, d) = self.moves.tolist()
        poor = good = 0.0
        poor_from_good, good_from_good = [], []
        for i, (_, score) in enumerate(self.line_scores(features).tolist()):
            if i:
                poor_from_good.append(good + c >= poor + a)
                good_from_good.append(good + d >= poor + b)
                poor, good = max(good + c, poor + a), max(good + d, poor + b)
            good += score
        found = np.zeros(len(features), np.int64)
        if len(found):
            found[-1] = good >= poor
            for i in range(len(found) - 1, 0, -1):
                found[i - 1] = (good_from_good if found[i] else poor_from_good)[i - 1]
        return found


class Stretches:
    """Labelled runs of lines, longest first, stored line by line: all first lines, then all second ones."""

    def __init__(self, stretches: list[tuple[np.ndarray, int]]) -> None:
        stretches = sorted(stretches, key=lambda s: -len(s[0]))
        lengths = np.array([len(f) for f, _ in stretches])
        self.sizes = [int((lengths > t).sum()) for t in range(lengths[0])]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)]).tolist()
        self.last = np.array(self.starts)[lengths - 1] + np.arange(len(lengths))
        self.lines = np.concatenate([np.stack([f[t] for f, _ in stretches[:n]]) for t, n in enumerate(self.sizes)])
        labels = np.array([label for _, label in stretches])
        self.labels = np.concatenate([labels[:n] for n in self.sizes])
        followed = self.labels[self.sizes[0] :]
        self.moves = np.diag([(followed == BOILERPLATE).sum(), (followed == CONTENT).sum()])

    def gradient(self, weights: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the mean log likelihood per line (forward and backward pass)."""
        score = self.lines @ weights
        scores = np.stack([np.zeros_like(score), score], axis=1)
        forward, backward, pairs = scores.copy(), np.zeros_like(scores), np.zeros((2, 2))
        steps = [
            (slice(before, before + n), slice(start, start + n))
            for before, start, n in zip(self.starts, self.starts[1:], self.sizes[1:], strict=False)
        ]
        for before, now in steps:
            came = forward[before]
            forward[now] += np.logaddexp(came[:, :1] + moves[0], came[:, 1:] + moves[1])
        total = np.logaddexp(*forward[self.last].T)
        for before, now in reversed(steps):
            ahead = (scores[now] + backward[now])[:, None, :] + moves
            pairs += np.exp(forward[before][:, :, None] + ahead - total[: len(ahead), None, None]).sum(axis=0)
            backward[before] = np.logaddexp(ahead[:, :, 0], ahead[:, :, 1])
        all_totals = np.concatenate([total[:n] for n in self.sizes])
        content = np.exp(forward[:, 1] + backward[:, 1] - all_totals)
        n = len(self.lines)
        return (self.labels - content) @ self.lines / n, (self.moves - pairs) / n


def fit_line_model(documents: list[tuple[np.ndarray, int]], steps: int = 150, penalty: float = 1e-3) -> LineModel | None:
    """A model learned from (features of the lines, label) of documents; None without both labels.

    Lines have no labels of their own: each teaches the label of its document.
    """
    stretches = [
        (features[i : i + STRETCH], label) for features, label in documents for i in range(0, len(features), STRETCH)
    ]
    if len({label for _, label in stretches}) < 2:
        return None
    every = np.concatenate([f for f, _ in stretches]).astype(np.float64)
    centre, spread = every.mean(axis=0), every.std(axis=0) + 1e-6
    data = Stretches([(np.column_stack([(f - centre) / spread, np.ones(len(f))]), label) for f, label in stretches])
    values = np.zeros(FEATURES + 1 + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):  # Adam
        by_weight, by_move = data.gradient(values[:-4], values[-4:].reshape(2, 2))
        slope = np.concatenate([by_weight, by_move.ravel()]) - penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(centre, spread, values[:-4], values[-4:].reshape(2, 2))


def _texts(batch: pa.RecordBatch, position: int) -> Iterator[bytes]:
    for text in batch.column(position).cast(pa.large_binary()):
        yield text.as_py() or b""


def learned_line_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineModel | None:
    """A model learned from about ``documents`` labelled documents, or all if fewer.

    ``labels`` holds ``doc_id`` and ``quality`` (1 for content, 0 for
    boilerplate). The documents are chosen by a hash of their id, so the features
    of that many documents are all that reaches the driver.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    share = documents / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [line_facts(text).features.astype(np.float32).tobytes() for text in _texts(batch, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lines, pa.binary()), batch.column(2)], names=["doc_id", "lines", "quality"]
            )

    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    chosen = chosen.select(F.col("doc_id").cast("string"), "text", F.col("quality").cast("int"))
    rows = sorted(map(tuple, chosen.mapInArrow(features, "doc_id string, lines binary, quality int").collect()))
    return fit_line_model([(np.frombuffer(r[1], np.float32).reshape(-1, FEATURES), r[2]) for r in rows if r[1]])


FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_quality(docs: DataFrame, model: LineModel | None, least_content: float = LEAST_CONTENT) -> DataFrame:
    """Counts and verdict for every document: ``doc_id``, the counts, ``base_failed``, ``content_share``, ``kept``.

    ``base_failed`` marks texts of fewer than 10 words or with over 20% of the
    words in repeated runs of five. ``content_share`` is the share of words in
    lines that the model labels content, 0 for texts without words; without a
    model every line is content. A null text counts as empty; texts are read whole,
    repeated rows are judged one by one, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = shared.value
        for batch in batches:
            rows = []
            for text in _texts(batch, 1):
                facts = line_facts(text)
                content = facts.n_words
                if chain is not None:
                    content = int(facts.line_words[chain.labels(facts.features) == CONTENT].sum())
                failed = (
                    facts.n_words < LEAST_WORDS
                    or 100 * facts.n_repeat_words > MOST_REPEATED_PERCENT * facts.n_words
                )
                share = content / facts.n_words if facts.n_words else 0.0
                rows.append((*(getattr(facts, f) for f in FACTS), failed, share, not failed and share >= least_content))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *columns], names=["doc_id", *FACTS, "base_failed", "content_share", "kept"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{f} long" for f in FACTS)
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {counts}, base_failed boolean, content_share double, kept boolean"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`with_quality` of all documents, with a line model learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return with_quality(docs, learned_line_model(docs, read_table(spark, data_dir, "labels")))
