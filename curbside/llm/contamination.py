"""Benchmark contamination: passages of test items that occur in documents.

Documents and items are fingerprinted by winnowing: every word 6-gram is
hashed, and of each 8 consecutive hashes the smallest is kept. Any 13 words in
common then share at least one kept fingerprint, so joining the fingerprints
finds every document that can hold a shared window. Those documents' hits are
extended to whole windows of 13 words, which decide the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.tables import lower_ascii, read_table, small, stored

WINDOW_WORDS = 13
GRAM_WORDS = 6
# What stands between words: ASCII other than digits and small letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text in order; a null text has none."""
    words = F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def over_runs(rows: DataFrame, source: str, size: int, pair: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with each array element joined with the ``size - 1`` after it.

    ``pair`` joins two runs, which may overlap. Runs double in width at each
    step, so an array of n elements takes n log(size) steps; runs that would
    pass the end of the array are left out.
    """
    length = F.size(source)
    rows = rows.withColumn("n_elements", length)
    width = 1
    while width < size:
        shift = min(width, size - width)
        rest = F.slice(source, shift + 1, F.greatest(F.size(source) - shift, F.lit(0)))
        rows = rows.withColumn(source, F.zip_with(source, rest, pair))
        width += shift
    whole = F.slice(source, 1, F.greatest(F.col("n_elements") - (size - 1), F.lit(0)))
    return rows.withColumn(source, whole).drop("n_elements")


def run_hashes(rows: DataFrame, source: str, size: int) -> DataFrame:
    """``rows`` with the word hashes in ``source`` replaced by those of ``size`` words."""
    return over_runs(rows, source, size, lambda a, b: F.xxhash64(a, b))


def _windows(items: DataFrame, size: int) -> DataFrame:
    """(window hash, item) of each run of ``size`` words of the items."""
    return (
        run_hashes(items.select("item_id", "words"), "words", size)
        .select("item_id", F.explode_outer("words").alias("window"))
        .where(F.col("window").isNotNull())
        .distinct()
    )


def _occurrences(docs: DataFrame, items: DataFrame, size: int, keep: Callable | None) -> DataFrame:
    """(doc_id, start, length, item_id) of each item window in the documents.

    ``keep`` narrows the documents to those that can hold one.
    """
    rows = keep(docs) if keep else docs
    windows = small(stored(_windows(items, size), "windows"))
    return (
        run_hashes(rows.select("doc_id", "words"), "words", size)
        .select("doc_id", F.posexplode_outer("words").alias("start", "window"))
        .join(windows, "window")
        .select("doc_id", "start", F.lit(size).alias("length"), "item_id")
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Words of each document that lie inside benchmark windows.

    Words are runs of letters, digits and non-ASCII characters after
    lower-casing A to Z. A window is 13 consecutive words of an item, or the
    whole item when it has fewer words. Returns, per id, ``n_words``,
    ``n_hit`` (words inside an occurring window), ``n_items`` and
    ``items_sha256`` (of the items with occurring windows, sorted as text,
    comma-joined) and ``contaminated``: at least one word in twenty is hit.

    Null or empty texts have no words and are never contaminated; items
    without words match nothing. Items of one id count once, and an item with
    a null id adds hit words but no item. Rows that repeat an id give equal
    results when their texts are equal; rows of one id with different texts
    share the windows found in any of them, at most up to their own length.
    Hits are found by id, so rows with a null id have none: give them one first. An
    empty table on either side is allowed, and further columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), word_hashes(F.col(text_column)).alias("words"))
    items = stored(
        benchmark.select(F.col(item_column).alias("item_id"), word_hashes(F.col(item_text_column)).alias("words"))
        .where(F.size("words") > 0),
        "items",
    )
    long_items = items.where(F.size("words") >= WINDOW_WORDS)

    def fingerprints(rows: DataFrame, key: str) -> DataFrame:
        grams = run_hashes(rows.select(key, "words"), "words", GRAM_WORDS)
        minima = over_runs(grams, "words", WINDOW_WORDS - GRAM_WORDS + 1, lambda a, b: F.least(a, b))
        # The outer form: below a plain explode Spark would add a filter that repeats the array.
        return minima.select(key, F.explode_outer(F.array_distinct("words")).alias("fingerprint")).where(
            F.col("fingerprint").isNotNull()
        )

    known = small(stored(fingerprints(long_items, "item_id").select("fingerprint").distinct(), "fingerprints"))
    hit_docs = stored(
        fingerprints(texts, "doc_id")
        .join(known, "fingerprint", "left_semi")
        .select("doc_id")
        .distinct(),
        "hit-documents",
    )
    found = _occurrences(texts, long_items, WINDOW_WORDS, lambda rows: rows.join(hit_docs, "doc_id", "left_semi"))
    # Shorter items are single windows; each of the at most 12 lengths is probed whole.
    short = items.where(F.size("words") < WINDOW_WORDS)
    for row in short.select(F.size("words").alias("n")).distinct().collect():
        found = found.unionByName(_occurrences(texts, short.where(F.size("words") == row.n), row.n, None))

    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("stop")))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(span["stop"] - F.greatest(span["start"], done["upto"]), F.lit(0))).alias("n"),
            F.greatest(done["upto"], span["stop"]).alias("upto"),
        ),
        lambda done: done["n"],
    )
    hits = found.groupBy("doc_id").agg(
        covered.cast("long").alias("hit_words"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    n_hit = F.least(F.coalesce("hit_words", F.lit(0).cast("long")), F.col("n_words"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return (
        texts.select("doc_id", F.size("words").cast("long").alias("n_words"))
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(items_found).cast("long").alias("n_items"),
            F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of all documents of the folder by its benchmark items."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
