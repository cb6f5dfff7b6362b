"""Language identification by known words, backing off to letter n-grams.

A model holds, per language, log frequencies of frequent words and of letter
n-grams of one to four letters. A word is scored by its own frequencies when
it is known. Otherwise its 4-grams decide, then its 3-grams, and so on down to
single letters: the longest length of which the model knows any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.tables import limit_batches, read_table, stored

# Labelled documents a model learns from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8_000
# Entries kept per language: the most frequent words, and n-grams of each length.
MODEL_WORDS = 30_000
MODEL_GRAMS = 10_000
LONGEST_GRAM = 4
UNKNOWN = "und"
# Word scores a task remembers before it starts afresh.
REMEMBERED_WORDS = 100_000
WORD = re.compile(r"[^\W\d_]+")
BETWEEN_WORDS = r"\P{L}+"


@dataclass
class Scores:
    """Log frequencies per language of many entries: a row number each, and one table of rows."""

    rows: dict[str, int] = field(default_factory=dict)
    table: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))


@dataclass
class LanguageModel:
    """Log frequencies per language, by word and by n-gram."""

    languages: list[str]
    words: Scores = field(default_factory=Scores)
    grams: Scores = field(default_factory=Scores)


class Predictor:
    """Applies a model to many texts, remembering the scores of words it meets."""

    def __init__(self, model: LanguageModel):
        self.languages, self.words, self.grams = model.languages, model.words, model.grams
        self.table = np.zeros((1 << 16, max(1, len(self.languages))))
        self.places: dict[str, int] = {}

    def grams_of(self, word: str) -> list[int]:
        """Rows of the longest n-grams of a word that the model knows."""
        get, padded = self.grams.rows.get, f" {word} "
        for size in range(LONGEST_GRAM, 0, -1):
            text = padded if size > 1 else word
            rows = [row for i in range(len(text) - size + 1) if (row := get(text[i : i + size])) is not None]
            if rows:
                return rows
        return []

    def learn(self, words: set[str]) -> None:
        """Scores new words: by their own frequencies, or else by their n-grams."""
        while len(self.places) + len(words) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        unseen, rows, sizes = [], [], []
        for word in words:
            place = self.places[word] = len(self.places)
            known = self.words.rows.get(word)
            if known is not None:
                self.table[place] = self.words.table[known]
            elif grams := self.grams_of(word):
                unseen.append(place)
                rows += grams
                sizes.append(len(grams))
            else:
                self.table[place] = 0
        if unseen:
            starts = np.cumsum(sizes) - sizes
            self.table[unseen] = np.add.reduceat(self.grams.table[rows], starts) / np.array(sizes)[:, None]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language of a text, and its probability among all."""
        words = WORD.findall(text.lower()) if text else []
        distinct = set(words)
        if not all(map(str.isalpha, distinct)):
            # Signs such as ½ and ² count as word characters, but aren't letters.
            letters = (c if c.isalpha() else " " for c in " ".join(words))
            words = "".join(letters).split()
            distinct = set(words)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        new = distinct.difference(self.places)
        if new and len(self.places) + len(new) > REMEMBERED_WORDS:
            self.places.clear()
            new = distinct
        if new:
            self.learn(new)
        total = self.table[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))].sum(axis=0)
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _log_frequencies(counts: pd.DataFrame, languages: list[str]) -> pd.DataFrame:
    """Smoothed log frequencies per language of (entry, lang, n) rows, by entry."""
    table = counts.pivot_table(index="entry", columns="lang", values="n", aggfunc="sum", fill_value=0)
    table = table.reindex(columns=languages, fill_value=0) + 0.5
    return np.log(table / table.sum())


def _scores(tables: list[pd.DataFrame]) -> Scores:
    every = pd.concat(tables)
    return Scores({entry: i for i, entry in enumerate(every.index)}, every.to_numpy())


def fit_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    documents: int = TRAINING_DOCUMENTS,
) -> LanguageModel:
    """A model learned from about ``documents`` labelled rows, or all if fewer.

    The rows are chosen by a hash of their id. Rows with a null text or
    language teach nothing. Without any labelled row the model knows no
    language and answers ``und`` to everything.
    """
    rows = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")
    ).where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    share = documents / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The outer forms keep Spark from repeating the arrays in filters below.
    words = F.array_remove(F.split(F.lower("text"), BETWEEN_WORDS), "")
    counts = stored(
        rows.select("lang", F.explode_outer(words).alias("entry")).where("entry is not null")
        .groupBy("lang", "entry").agg(F.count(F.lit(1)).alias("n")),
        "word-counts",
    )
    padded = F.concat(F.lit(" "), "entry", F.lit(" "))

    def pieces(size: int) -> Column:
        text = padded if size > 1 else F.col("entry")
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (size - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.substring(text, i, size))

    grams = (
        counts.select("lang", "n", F.explode_outer(F.concat(*map(pieces, range(1, LONGEST_GRAM + 1)))).alias("entry"))
        .groupBy("lang", "entry").agg(F.sum("n").alias("n")).withColumn("size", F.length("entry"))
    )
    known = counts.where("n > 1").withColumn("size", F.lit(0))

    def most_frequent(entries: DataFrame, kept: int) -> pd.DataFrame:
        order = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "entry")
        return entries.withColumn("place", F.row_number().over(order)).where(F.col("place") <= kept).toPandas()

    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([])
    table = most_frequent(grams, MODEL_GRAMS)
    grams_by_size = [_log_frequencies(entries, languages) for _, entries in table.groupby("size")]
    words = _log_frequencies(most_frequent(known, MODEL_WORDS), languages)
    return LanguageModel(languages, _scores([words]), _scores(grams_by_size))


def with_language(
    docs: DataFrame, model: LanguageModel, lang_name: str, score_name: str, text_column: str = "text"
) -> DataFrame:
    """``docs`` with the predicted language and its probability added.

    Texts that are null or without a letter are ``und`` with score 0. The
    prediction reads nothing but the text, whole.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(shared.value)
        for batch in batches:
            answers = [predictor.predict(text.as_py()) for text in batch.column(batch.schema.get_field_index(text_column))]
            langs, scores = zip(*answers, strict=True) if answers else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, lang_name, score_name],
            )

    schema = docs.schema
    return docs.mapInArrow(predict, type(schema)(list(schema.fields)).add(lang_name, "string").add(score_name, "double"))


def in_held_out_fifth(id_column: str) -> Column:
    """Whether a row belongs to the fifth kept out of training, by its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labels.

    Returns ``doc_id``, ``held_out`` (the document taught nothing),
    ``lang_pred`` and ``score``.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~in_held_out_fifth("doc_id")))
    rows = docs.select("doc_id", in_held_out_fifth("doc_id").alias("held_out"), "text")
    return with_language(rows, model, "lang_pred", "score").drop("text")
