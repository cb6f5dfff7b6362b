"""Groups of text keys that are spellings of one another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.session import checkpointed

# A mistyped word has at least this many characters and no digit, and the key
# meant has this many times the rows.
TYPO_LENGTH = 6
TYPO_RATIO = 10


def _gap_forms(key: Column) -> Column:
    """Every text that replaces one or more letters inside a run of letters by an apostrophe."""

    def from_start(i: Column) -> Column:
        run = F.length(F.regexp_extract(F.substring(key, i, F.length(key)), r"^\p{L}+", 0))
        before = F.substring(key, F.lit(1), i - 1)
        # At least one letter stays on either side.
        open_here = before.rlike(r"\p{L}\z") & (run > 1)
        lengths = F.when(open_here, F.sequence(F.lit(1), F.greatest(run - 1, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return F.transform(lengths, lambda n: F.concat(before, F.lit("'"), F.substring(key, i + n, F.length(key))))

    return F.flatten(F.transform(F.sequence(F.lit(1), F.length(key)), from_start))


def shortened_links(keys: DataFrame) -> DataFrame:
    """(``a``, ``b``): an apostrophe between two letters of ``a`` stands for letters of ``b``.

    The longer key gives all the forms it could be shortened to, and equal texts
    meet in a join: no pair is compared that isn't a link.
    """
    short = keys.where(F.col("key").rlike(r"\p{L}'\p{L}")).select(F.col("key").alias("a"))
    forms = keys.select(F.col("key").alias("b"), F.explode(_gap_forms(F.col("key"))).alias("a"))
    return forms.join(short, "a").select("a", "b").distinct()


def mistyped_links(keys: DataFrame) -> DataFrame:
    """(``a``, ``b``): equal word for word but for one letter of one word, ``b`` being far more frequent.

    Two words that differ by one character added, dropped or changed become equal
    when each drops at most one, so keys meet in a join on what is left. The keys sharing
    such a rest differ in one place, which bounds their number by the alphabet.
    """
    words = keys.select("key", "rows", F.split("key", " ").alias("words"))
    placed = words.select("key", "rows", "words", F.posexplode("words").alias("place", "word"))
    placed = placed.where((F.length("word") >= TYPO_LENGTH) & ~F.col("word").rlike("[0-9]"))
    word = F.col("word")
    without_one = F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))),
    )
    rests = placed.select(
        "key", "rows", "word", "place",
        F.xxhash64(F.slice("words", F.lit(1), F.col("place")), F.lit("|"), F.slice("words", F.col("place") + 2, F.size("words"))).alias("others"),
        F.explode(F.array_distinct(F.concat(F.array(word), without_one))).alias("rest"),
    )
    other = rests.select(F.col("key").alias("b"), F.col("rows").alias("b_rows"), F.col("word").alias("b_word"), "place", "others", "rest")
    near = rests.join(other, ["place", "others", "rest"]).where(F.col("b_rows") >= TYPO_RATIO * F.col("rows"))
    close = F.levenshtein("word", "b_word") == 1
    return near.where(close).select(F.col("key").alias("a"), "b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(``key``, ``group``) of every linked key: the smallest key reachable from it.

    Each round ties every key to the smallest known key of its group and looks one step
    further from there, so the distance covered doubles. A key with very many
    links costs aggregates and joins on them, never one task holding them all.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = checkpointed(both)
    groups = checkpointed(both.groupBy("a").agg(F.least("a", F.min("b")).alias("group")))
    while True:
        # The smallest group among a key's neighbours, then the group of that group's own key.
        seen = both.join(groups.select(F.col("a").alias("b"), "group"), "b").groupBy("a").agg(F.min("group").alias("seen"))
        lower = groups.join(seen, "a").select("a", F.least("group", "seen").alias("group"), F.col("group").alias("was"))
        onward = groups.select(F.col("a").alias("group"), F.col("group").alias("further"))
        lower = lower.join(onward, "group", "left").select("a", F.least("group", "further").alias("group"), "was")
        lower = checkpointed(lower)
        groups = lower.select("a", "group")
        if lower.where(F.col("group") != F.col("was")).isEmpty():
            return groups.withColumnRenamed("a", "key")


def spelling_groups(counts: DataFrame, key: str, rows: str) -> DataFrame:
    """``counts`` (one row per key) with ``cluster_name`` and ``cluster_rows`` of each key's spelling group.

    Keys linked by :func:`shortened_links` or :func:`mistyped_links`, directly or
    through others, form a group. It is named after its key with the most
    rows, the smaller one on ties. A key without links is a group of its own.
    """
    keys = checkpointed(counts.select(F.col(key).alias("key"), F.col(rows).alias("rows")))
    links = reduce(DataFrame.unionByName, (shortened_links(keys), mistyped_links(keys)))
    groups = linked_groups(links)
    members = checkpointed(keys.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key")))
    # The smallest struct: most rows first, then the smaller key.
    best = F.min(F.struct((-F.col("rows")).alias("fewer"), F.col("key")))
    named = members.groupBy("group").agg(best["key"].alias("cluster_name"), F.sum("rows").alias("cluster_rows"))
    return members.join(named, "group").select(F.col("key").alias(key), F.col("rows").alias(rows), "cluster_name", "cluster_rows")
