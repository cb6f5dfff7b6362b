"""Personal data in texts, and the words that give it away.

Patterns find email and IP addresses, card and phone numbers. Words of the same
texts can reveal a value even when it is hidden. How strongly is estimated over
the whole corpus: the pointwise mutual information of word and value, as a share
of the information in the value itself. Words beyond a threshold are hidden too.

Most values stand in one document, where any rare word would seem to tell them.
So each value also counts as one of its kind: an email address by its domain, an
IP address by its network, card and phone numbers by their first digits. A word
has to meet a value, or others of its kind, in several different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.tables import read_table, small, stored

# A possessive run that starts where no such character stands before, or where
# the last match ended, finds the same addresses without trying each character.
# Repeated groups are possessive: others recurse once per repeat, and a long run
# of digits or dots would overflow the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
# Different texts in which word and value must meet, and the share of the
# value's information a word must carry, before the word is hidden.
LEAST_TEXTS = 3
LEAST_SHARE = 0.8
LEAST_LETTERS = 3
# Parts into which the copies of one text are dealt when they meet its spans.
SALTS = 16
SPANS = "array<struct<kind:string,start:int,stop:int,value:string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check-digit rule of payment cards."""
    characters = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    weighed = F.transform(
        F.transform(characters, lambda c: F.ascii(c) - 48),
        lambda v, i: F.when(i % 2 == 0, v).otherwise(v * 2 - F.when(v > 4, 9).otherwise(0)),
    )
    return F.aggregate(weighed, F.lit(0), lambda total, v: total + v) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        digits = _digits(match)
        return F.length(digits).between(13, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _matches(text: str, pattern: str) -> Column:
    """Structs (start, stop, value) of all matches of a pattern in a column.

    The pieces between matches give their places: Spark has no function that
    returns where all matches stand.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece)).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
    )
    empty = F.array().cast("array<struct<start:int,stop:int,value:string>>")

    def place(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        stop = start + F.length(match["value"])
        span = F.struct(start.alias("start"), stop.alias("stop"), match["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    placed = F.aggregate(
        F.filter(found, lambda m: m["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        place,
        lambda done: done["spans"],
    )
    return F.when(F.col(text).rlike(pattern), placed).otherwise(empty)


def _of_kind(kind: str) -> Column:
    """The valid matches of one kind in ``text``, as (kind, start, stop, value)."""
    return F.transform(
        F.filter(_matches("text", PATTERNS[kind]), lambda m: _valid(kind, m["value"])),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["stop"].alias("stop"), m["value"].alias("value")),
    )


def _folded(text: Column) -> Column:
    """Lower case with every character in its place; of all letters only İ would become two."""
    return F.lower(F.translate(text, "İ", "I"))


def _replaced(text: Column, spans: Column, filler: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``filler(span, from)`` for each span, from where the last one ended."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    return F.aggregate(
        by_place,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["stop"]).alias("at"),
            F.concat(
                done["out"],
                F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))),
                filler(s, F.greatest(done["at"], s["start"])),
            ).alias("out"),
        ),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))),
    )


def _hidden(text: Column, spans: Column) -> Column:
    """``text`` with spans replaced by their kind; overlapping ones by that of the first."""
    return _replaced(text, spans, lambda s, start: F.when(s["start"] < start, "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]"))))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces for the characters of spans, so that all others keep their place."""
    return _replaced(text, spans, lambda s, start: F.repeat(F.lit(" "), F.greatest(s["stop"] - start, F.lit(0))))


def _values(spans: Column) -> Column:
    """What a text gives away: each value, and the kind of values it belongs to."""

    def named(s: Column) -> Column:
        value, digits = F.lower(s["value"]), _digits(s["value"])
        whole = F.when(s["kind"].isin("card", "phone"), digits).otherwise(value)
        family = (
            F.when(s["kind"] == "email", F.regexp_extract(value, "@.*", 0))
            .when(s["kind"] == "ip", F.regexp_extract(value, r"^[0-9]+\.[0-9]+\.", 0))
            .when(s["kind"] == "card", F.substring(digits, 1, 6))
            .otherwise(F.substring(digits, 1, 4))
        )
        return F.array(F.concat(s["kind"], F.lit(" "), whole), F.concat(s["kind"], F.lit(" like "), family))

    return F.array_distinct(F.flatten(F.transform(spans, named)))


def _words(text: Column) -> Column:
    return F.array_distinct(F.split(text, r"[^\p{L}]+"))


def _revealing(marked: DataFrame, texts: DataFrame, meetings: DataFrame) -> DataFrame:
    """(value, word) pairs in which the word gives the value away.

    Copies of a text with values count once, and words inside values don't count.
    """
    met = meetings.groupBy("value", "with_value", "word").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= LEAST_TEXTS)
    # The outer form keeps Spark from repeating the split in a filter below.
    spread = (
        texts.select(F.explode_outer(_words(_folded(F.col("text")))).alias("word"), F.lit(1).alias("n"))
        .unionByName(marked.select(F.explode_outer(_words(_folded(F.col("text")))).alias("word"), (-F.col("copies")).alias("n")))
        .unionByName(marked.select(F.explode_outer(_words(F.col("plain"))).alias("word"), F.lit(1).alias("n")))
    )
    with_word = spread.groupBy("word").agg(F.sum("n").alias("with_word"))
    copies = marked.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    n_texts = float(max(texts.count() - copies, 1))
    information = F.log(F.lit(n_texts) / F.col("with_value"))
    mutual = F.log(F.col("both") * n_texts / (F.col("with_value") * F.col("with_word")))
    return (
        met.join(with_word, "word")
        .where((information > 0) & (mutual >= LEAST_SHARE * information - 1e-9))
        .select("value", "word")
    )


def _terms(plain: Column, words: Column) -> Column:
    """Spans of all occurrences of ``words``, found by cutting the text where words begin and end."""
    return F.aggregate(
        F.split(plain, r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})"),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda done, piece: F.struct(
            (done["at"] + F.length(piece)).alias("at"),
            F.when(
                F.array_contains(words, piece),
                F.concat(
                    done["spans"],
                    F.array(F.struct(
                        F.lit(TERM).alias("kind"), done["at"].alias("start"), (done["at"] + F.length(piece)).alias("stop"), piece.alias("value")
                    )),
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``doc_id``, ``spans``, ``clean``): what to hide in each text.

    ``spans`` holds (kind, start, stop, value) in code points, stop exclusive,
    sorted by kind in the order email, ip, card, phone, term, then by start.
    Matches of one kind don't overlap; those of different kinds may. Terms are
    words of three letters or more, in lower case, outside all other spans, and
    only in texts that hold a value they reveal. ``clean`` is the text with
    spans replaced by their kind in brackets.

    Null texts count as empty and have no spans. Repeated rows and copies give
    equal results and count as one text when words are weighed. An empty table
    gives an empty result; further columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.md5("text"))
    # Exploding an array of one keeps Spark from finding all spans twice, for the filter and the result.
    base = F.explode_outer(F.array(F.concat(*map(_of_kind, PATTERNS)))).alias("base")
    marked = stored(
        texts.select("content", "text", base).where(F.size("base") > 0)
        .groupBy("content").agg(F.first("text").alias("text"), F.first("base").alias("base"), F.count(F.lit(1)).alias("copies"))
        .withColumns({"plain": _folded(_blanked(F.col("text"), F.col("base"))), "values": _values(F.col("base"))}),
        "personal-data",
    )
    # Values of fewer texts can't meet a word often enough.
    with_value = F.count(F.lit(1)).alias("with_value")
    values = stored(
        marked.select(F.explode("values").alias("value")).groupBy("value").agg(with_value).where(F.col("with_value") >= LEAST_TEXTS),
        "values",
    )
    meetings = (
        marked.select("content", "values", _words(F.col("plain")).alias("words"))
        .select("content", "words", F.explode("values").alias("value"))
        .join(small(values), "value")
        .select("content", "value", "with_value", F.explode("words").alias("word"))
        .where(F.length("word") >= LEAST_LETTERS)
    )
    revealing = stored(_revealing(marked, texts, meetings), "revealing-words")
    told = meetings.join(revealing, ["value", "word"]).groupBy("content").agg(F.collect_set("word").alias("words"))
    spans = marked.join(told, "content", "left").select(
        "content",
        F.when(F.col("words").isNull(), F.col("base")).otherwise(F.concat("base", _terms(F.col("plain"), F.col("words")))).alias("spans"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    salted = texts.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(_hidden(F.col("text"), F.col("spans")))
    return salted.join(spans, ["content", "salt"], "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"), clean.alias("clean")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents of the folder, counted and digested.

    Returns ``doc_id``, the number of spans of each base kind, ``base_sha256``
    of the base spans and ``spans``, both as comma-joined kind:start:stop.
    """
    found = personal_spans(read_table(spark, data_dir, "documents")).select("doc_id", "spans")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
