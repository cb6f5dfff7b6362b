"""Text operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from collections import Counter
from importlib.resources import files
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbside.llm import (
    contamination,
    exact_duplicates,
    languages,
    licences,
    mixing,
    near_duplicates,
    page_text,
    personal_data,
    repeated_passages,
    tables,
    token_files,
)
from curbside.llm.hashing import overlap, shingles
from tests.llm.conftest import SCHEMA, prose, rows_with


def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeated_strings_go_as_in_a_plain_scan(spark, odd_docs, no_docs):
    docs = pairs(odd_docs)
    seen = Counter()
    for _, text in docs:
        data = (text or "").encode()
        seen.update(data[p : p + 400] for p in range(len(data) - 399))
    want = []
    for key, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 399):
            if seen[data[p : p + 400]] > 1:
                gone[p : p + 400] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want.append((key, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    got = repeated_passages.without_repeats(odd_docs).drop("kept").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert repeated_passages.without_repeats(no_docs).count() == 0


def test_periodic_text_repeats_itself(spark):
    docs = spark.createDataFrame([(1, "ab" * 400), (2, "c" * 399)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in repeated_passages.without_repeats(docs).collect()}
    assert got == {1: 800, 2: 0}


def test_shuffle_files_go_once_a_passing_table_is_written(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {f for folder in manager.localDirs() for f in Path(folder.getPath()).rglob("shuffle_*.data")}

    before, setting = shuffle_files(), spark.conf.get(tables.SHUFFLE_CLEANUP_CONF, None)
    with tables.passing(spark) as keep:
        counted = keep(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counted")
        deadline = time.monotonic() + 20
        while (left := shuffle_files() - before) and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not left
        assert counted.count() == 7
    assert spark.conf.get(tables.SHUFFLE_CLEANUP_CONF, None) == setting


def test_exact_groups_keep_the_largest_id(odd_docs, no_docs):
    groups = {}
    for key, text in pairs(odd_docs):
        groups.setdefault(lower(text), []).append(key)
    want = []
    for text, keys in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(k, max(keys), len(keys), k == max(keys), digest) for k in keys]
    assert sorted(map(tuple, exact_duplicates.duplicate_groups(odd_docs).collect())) == sorted(want)
    assert exact_duplicates.duplicate_groups(no_docs).count() == 0


def test_languages_of_held_out_texts(spark, small_dir, odd_docs, no_docs):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = languages.document_languages(spark, small_dir).join(docs.select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out").collect()
    assert held_out and np.mean([r.lang == r.lang_pred for r in held_out]) > 0.95
    model = languages.fit_languages(odd_docs)
    odd = {r.text: (r.p, r.s) for r in languages.with_language(odd_docs, model, "p", "s").collect()}
    assert odd[None] == odd[""] == odd["123 !!"] == ("und", 0.0)
    assert languages.fit_languages(no_docs).languages == []


def test_texts_with_more_words_than_are_remembered(monkeypatch):
    monkeypatch.setattr(languages, "REMEMBERED_WORDS", 3)
    words = languages.Scores({"the": 0, "el": 1}, np.array([[-1.0, -5.0], [-5.0, -1.0]]))
    model = languages.LanguageModel(["en", "es"], words)
    predictor = languages.Predictor(model)
    assert predictor.predict("the cat")[0] == "en"
    assert predictor.predict("the el a b c d el") == languages.Predictor(model).predict("the el a b c d el")
    assert predictor.predict("the cat")[0] == "en"


def test_number_signs_are_no_letters():
    model = languages.LanguageModel(["en", "es"], languages.Scores({"the": 0}, np.array([[-1.0, -5.0]])))
    predict = languages.Predictor(model).predict
    assert predict("½ ² ③ 12 _") == (languages.UNKNOWN, 0.0)
    assert predict("the²") == predict("the") and predict("the")[0] == "en"


def test_mix_meets_targets_and_repeats_nothing_too_often(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(rows_with([prose(i, 5 + i % 40) for i in range(600)]), SCHEMA)
    mix = mixing.mixed_sources(mixing.single_source(docs)).collect()
    for name in ("a", "b", None):
        own = [r for r in mix if r.source_key == [name]]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].targets[0]) < 20
        assert max(r.copies for r in own) <= 3
    again = mixing.mixed_sources(mixing.single_source(docs.repartition(7))).collect()
    assert sorted((r.doc_id, r.copies) for r in mix) == sorted((r.doc_id, r.copies) for r in again)
    assert mixing.mixed_sources(mixing.single_source(odd_docs)).count() == odd_docs.count()
    assert mixing.mixed_sources(mixing.single_source(no_docs)).count() == 0


def test_one_very_long_document_leaves_no_source_short(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", 20)
    texts = [("w " * (5000 if i == 7 else 100 + i % 50), "ab"[i % 2]) for i in range(240)]
    docs = spark.createDataFrame([(i, text, [source]) for i, (text, source) in enumerate(texts)], "doc_id long, text string, sources array<string>")
    mix = mixing.mixed_sources(docs, seed=1).toPandas()
    for _, rows in mix.groupby(mix["source_key"].str[0]):
        target = rows["targets"].iloc[0][0]
        assert abs((rows["size"] * rows["copies"]).sum() - target) < 0.01 * target


def test_flow_routes_shared_documents_to_the_source_in_need():
    assert mixing.source_targets({"a": 10, "b": 1000}) == {"a": 30.0, "b": 980.0}
    given = mixing.route([(("a",), 100), (("a", "b"), 100), (("b",), 10)], {"a": 100, "b": 110})
    assert given == [100, 100, 10]


def test_near_groups_match_all_pairs(spark, odd_docs, no_docs):
    docs = {k: t for k, t in pairs(odd_docs)}
    bags = {k: shingles(t) for k, t in docs.items()}
    group = {k: k for k in docs}
    for a in sorted(docs):
        for b in sorted(docs):
            if a < b and overlap(bags[a], bags[b]) >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates.near_duplicate_groups(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.doc_id: r.class_id for r in got} == group
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_links_inside_large_bands_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRED_MEMBERS", 2)
    words, texts = prose(20, 200).split(), []
    draw = np.random.default_rng(21)
    for i in range(40):  # about two thirds alike, so few links between different i
        own = list(words)
        for j in draw.integers(0, 200, 4):
            own[j] = f"own{i}x{j}"
        partner = list(own)
        partner[(i * 5) % 200] = f"other{i}"
        texts += [" ".join(own), " ".join(partner)]
    bags = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if overlap(bags[a], bags[b]) >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 20 < len(set(group)) <= 40
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows_with(texts), SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(group))


def test_signatures_agree_with_weighted_similarity():
    draw = np.random.default_rng(5)
    errors = []
    for _ in range(100):
        values = np.unique(draw.integers(0, 2**63, 60).astype(np.uint64))
        a, b = draw.integers(1, 30, len(values)), draw.integers(1, 30, len(values))
        agree = (near_duplicates.signature(values, a) == near_duplicates.signature(values, b)).mean()
        errors.append(agree - overlap((values, a), (values, b)))
    assert abs(np.mean(errors)) < 0.02


def test_contamination_matches_a_plain_scan(spark, no_docs):
    item, short = prose(7, 30), "tiny test item"
    texts = [
        prose(8, 40) + " " + " ".join(item.split()[3:20]) + ". " + prose(9, 10),
        prose(10, 500) + " " + " ".join(item.split()[:13]), " ".join(item.split()[:12]), None, "", short.upper() + "!", item + " " + item,
    ]
    docs = spark.createDataFrame(rows_with(texts), SCHEMA)
    items = [(1, item), (2, short), (3, None), (None, prose(9, 10)), (10, item)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = []
    for key, text in enumerate(texts):
        words, hit, found = word.findall(lower(text)), set(), set()
        for name, passage in items:
            tested = word.findall(lower(passage))
            size = min(13, len(tested))
            windows = {tuple(tested[i : i + size]) for i in range(len(tested) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.update({str(name)} if name is not None else ())
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((key, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    assert sorted(map(tuple, contamination.contamination(docs, bench).collect())) == want
    assert contamination.contamination(no_docs, bench).count() == 0
    assert contamination.contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_personal_data_and_words_that_reveal_it(spark, no_docs):
    # Addresses and numbers below are invented.
    texts = ["Mail a.b@x.example.com_c@y.example.org, now.", "ip 10.0.0.1 and 300.1.1.1", "ñ 4111 1111 1111 1111 or 4111111111111112", "+1 (555) 123-4567", None, ""]
    texts += [f"{prose(i, 9)} Zorblat boss@corp.example.com {prose(i + 50, 9)}" for i in range(4)] + [prose(i, 30) for i in range(100, 120)]
    found = {r.doc_id: r for r in personal_data.personal_spans(spark.createDataFrame(rows_with(texts), SCHEMA)).collect()}
    spans = {k: [(s.kind, s.value) for s in r.spans] for k, r in found.items()}
    assert spans[0] == [("email", "a.b@x.example.com"), ("email", "_c@y.example.org")]
    assert spans[1] == [("ip", "10.0.0.1")]
    assert spans[2] == [("card", "4111 1111 1111 1111")]
    assert spans[3] == [("phone", "+1 (555) 123-4567")]
    assert spans[4] == spans[5] == []
    assert spans[6] == [("email", "boss@corp.example.com"), ("term", "zorblat")]
    assert "[term] [email]" in found[6].clean
    assert personal_data.personal_spans(no_docs).count() == 0


def test_long_runs_of_digits_and_dots_are_read_whole(spark):
    # Made-up texts.
    texts = ["7" * 100_000 + " 10.0.0.1", "me@example" + ".a" * 50_000 + " 10.0.0.2", "1.2.3.4.5.6.7.8.9"]
    found = personal_data.personal_spans(spark.createDataFrame(rows_with(texts), SCHEMA)).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in found}
    assert spans == {0: [("ip", 100_001, 100_009)], 1: [("email", 0, 100_010), ("ip", 100_011, 100_019)], 2: [("ip", 0, 7), ("ip", 8, 15)]}


def test_licence_texts_match_whatever_their_spelling(spark, no_docs):
    mit = next(text for _, text in licences.KNOWN_LICENCES if text.startswith("Permission is hereby"))
    texts = ["Copyright (c) 2020 Made Up Name\n\n" + mit.upper(), "News.\nReleased under the MIT licence!\nMore.", mit + " but not quite", None, ""]
    got = licences.licence_scan(spark.createDataFrame(rows_with(texts), SCHEMA), licences.known_licences(spark)).collect()
    assert sorted((r.doc_id, r.licence, r.notices) for r in got) == [(0, "MIT", ""), (1, None, "MIT"), (2, None, ""), (3, None, ""), (4, None, "")]
    assert licences.licence_scan(no_docs, licences.known_licences(spark)).count() == 0


def test_documents_without_an_id_keep_their_notices(spark):
    rows = [(None, "News.\nReleased under the MIT licence!"), (None, "News."), (None, None), (1, "News.")]
    got = licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()
    assert sorted(r.notices for r in got) == ["", "", "", "MIT"]


def test_common_licences_are_known_by_text_and_notice(spark):
    folder = files("curbside.llm") / "licence_texts"
    names = sorted(file.name.removesuffix(".txt") for file in folder.iterdir())
    texts = [(folder / f"{name}.txt").read_text(encoding="utf-8") for name in names]
    lines = {
        "This software is distributed under the terms of the GNU GPL v3 or later.": "GPL-3.0",
        "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under the Mozilla Public License, v. 2.0": "MPL-2.0",
        "Available under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Licensed under the terms of a contract": "",
    }
    docs = spark.createDataFrame(rows_with([*texts, *(f"News.\n{line}" for line in lines)]), SCHEMA)
    known = licences.known_licences(spark)
    got = sorted((r.doc_id, r.licence, r.notices) for r in licences.licence_scan(docs, known).collect())
    assert [x[1] for x in got[: len(names)]] == names
    assert [x[2] for x in got[len(names) :]] == [*lines.values()]
    clashes = known.groupBy(licences.licence_digest(F.col("text"))).agg(F.count_distinct("licence").alias("n")).where("n > 1")
    assert clashes.count() == 0


def test_article_text_without_page_furniture(spark):
    page = (
        "<html><head><title>T</title></head><body><nav>Menu</nav><div class='cookie-notice'>Accept</div><article><h1>A &amp; B</h1>"
        "<p>one <b>two</b>\n three<p>four<div class=comments><p>Nice!</p></div><script>x='</p>'</script></article><footer>f</footer>"
    )
    plain = [f"<body><div>Welcome to our site</div><p>story {i}</p></body>" for i in range(4)]
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://b.example", "")] + [
        (10 + i, f"http://c.example/{i}", html) for i, html in enumerate(plain)
    ]
    got = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "A & B\none two three\nfour"
    assert got[2] == got[3] == ""
    assert [got[10 + i] for i in range(4)] == [f"story {i}" for i in range(4)]


def test_code_lengths_are_complete_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144])
    free, limited = token_files.code_lengths(counts), token_files.code_lengths(counts, 5)
    assert limited.max() == 5 and sum(0.5**limited) == sum(0.5**free) == 1
    assert (counts * free).sum() <= (counts * limited).sum()


def test_token_files_round_trip(spark, odd_docs, no_docs):
    folder = os.environ.get(token_files.TOKENIZER_VARIABLE)
    if not folder:
        pytest.skip(f"{token_files.TOKENIZER_VARIABLE} names no tokenizer folder")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{folder}/{token_files.TOKENIZER_FILE}")
    ids = [(k, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for k, t in pairs(odd_docs)]
    want, start = [], 0
    for key, x in sorted(ids):
        want.append((key, start, len(x), zlib.crc32(np.array(x, "<u4").tobytes())))
        start += len(x)
    assert sorted(map(tuple, token_files.token_digests(odd_docs).collect())) == want
    assert token_files.token_digests(no_docs).count() == 0


def test_words_of_any_latin_letter_have_the_ids_of_the_tokenizer():
    folder = os.environ.get(token_files.TOKENIZER_VARIABLE)
    if not folder:
        pytest.skip(f"{token_files.TOKENIZER_VARIABLE} names no tokenizer folder")
    with open(f"{folder}/{token_files.TOKENIZER_FILE}", encoding="utf-8") as file:
        words = token_files.WordTokenizer(file.read())
    texts = [text for c in map(chr, range(0x80, 0x250)) for text in (c, f"n{c}", f"{c}n.", f"a N{c}{c}a, b")]
    want = [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [x.tolist() for x in words.ids(texts)] == want


def test_capitals_and_signs_need_no_ids_of_their_own():
    folder = os.environ.get(token_files.TOKENIZER_VARIABLE)
    if not folder:
        pytest.skip(f"{token_files.TOKENIZER_VARIABLE} names no tokenizer folder")
    with open(f"{folder}/{token_files.TOKENIZER_FILE}", encoding="utf-8") as file:
        words = token_files.WordTokenizer(file.read())
    texts = ["Harbour harbour, HARBOUR.\x0bharbour!? Harbour###", "don't  (harbour) harbour1. \"Été,\" ÉTÉ...", "", "\n"]
    want = [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [x.tolist() for x in words.ids(texts)] == want
    assert sorted(filter(str.isalpha, words.known)) == ["harbour", "été"]


def test_workers_forget_words_after_their_task(spark):
    folder = os.environ.get(token_files.TOKENIZER_VARIABLE)
    if not folder:
        pytest.skip(f"{token_files.TOKENIZER_VARIABLE} names no tokenizer folder")
    definition = token_files.tokenizer_definition(spark)

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(token_files.word_tokenizer(definition).known)]})

    docs = spark.range(64, numPartitions=16).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    token_files.tokenized(docs, definition).write.format("noop").mode("overwrite").save()
    assert {r.n for r in docs.select("doc_id").mapInArrow(remembered, "n long").collect()} == {0}


def test_whole_texts_reach_workers_a_few_megabytes_at_a_time(spark):
    docs = spark.range(40, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 100_000).alias("text"))

    def first_of_each(batches):
        for batch in batches:
            yield batch.select(["doc_id"]).slice(0, 1)

    before = spark.conf.get(tables.BATCH_CONF)
    spark.conf.unset(tables.BATCH_CONF)
    try:
        token_files.tokenized(docs, "{}")
        assert docs.mapInArrow(first_of_each, "doc_id long").count() >= 4
        spark.conf.set(tables.BATCH_CONF, "9m")
        token_files.tokenized(docs, "{}")
        assert spark.conf.get(tables.BATCH_CONF) == "9m"
    finally:
        spark.conf.set(tables.BATCH_CONF, before)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        assert kept.select("doc_id").distinct().count() > 0.5 * docs.count()
    assert kept.where(F.col("text").isNull()).count() == 0


def test_pipeline_keeps_documents_without_labels_or_ids(spark, small_dir):
    import corpus_pipeline

    texts = [prose(i, 60) for i in range(6)] + [prose(5, 60), None, "123 !!"]
    rows = [(i if i < 3 else None, text, None, "a") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, small_dir)
    assert sorted(r.text for r in docs.collect()) == sorted(texts[:6])
