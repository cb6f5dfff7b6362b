"""From raw documents to token files: five stages over a documents table.

Each stage takes the documents its predecessor kept and returns those it
keeps, with the same columns. Documents without an id are told apart by their
text. The last one writes token files and returns what
they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import contamination, languages, mixing, near_duplicates, tables, token_files


def document_key() -> Column:
    """The id, or for a null one a number drawn from the text, beyond the usual ids."""
    drawn = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return F.coalesce(F.col("doc_id").cast("long"), drawn)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognisable language: no text, or no letter.

    Without any labelled document no language is known, and every text with a
    letter is kept.
    """
    model = languages.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lang, score = tables.free_name(docs, "lang_found"), tables.free_name(docs, "lang_score")
    found = languages.with_language(docs, model, lang, score)
    return found.where(F.col(lang) != languages.UNKNOWN).drop(lang, score)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    key = tables.free_name(docs, "key")
    keyed = docs.withColumn(key, document_key())
    groups = near_duplicates.near_duplicate_groups(keyed, key)
    kept = groups.where("doc_id = class_id").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages fill a twentieth or more."""
    benchmark = tables.read_table(spark, sf_dir, "benchmark")
    key = tables.free_name(docs, "key")
    keyed = docs.withColumn(key, document_key())
    found = contamination.contamination(keyed, benchmark, key).where("contaminated")
    return keyed.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of words."""
    key, copies = tables.free_name(docs, "key"), tables.free_name(docs, "copies")
    keyed = docs.withColumn(key, document_key())
    mix = mixing.mixed_sources(mixing.single_source(keyed.withColumn("doc_id", F.col(key))))
    drawn = mix.where("copies > 0").groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(copies))
    repeated = keyed.join(drawn, key).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.select(*docs.columns)


def written_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the mix as token files; returns what the files hold per document."""
    return token_files.token_digests(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", mixed_to_weights),
    ("token files", written_as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
