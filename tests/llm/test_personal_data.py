"""Words that reveal personal data, against a plain count over all texts."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from curbside.llm import personal_data
from tests.llm.conftest import SCHEMA, prose, rows_with

EMAIL = re.compile(r"[a-z0-9.]+(@[a-z.]+[a-z])")


def plain_terms(texts):
    """{text: [(start, stop, word)]} for texts whose only values are simple email addresses."""
    distinct = Counter(texts)
    words, values = {}, {}
    for text in distinct:
        blank = EMAIL.sub(lambda m: " " * len(m[0]), text.lower())
        words[text] = [(m.start(), m.end(), m[0]) for m in re.finditer(r"[^\W\d_]+", blank)]
        values[text] = {v for m in EMAIL.finditer(text.lower()) for v in (m[0], m[1])}
    # Copies of texts without values count each.
    weight = {text: 1 if values[text] else n for text, n in distinct.items()}
    total, with_word, with_value, both = sum(weight.values()), Counter(), Counter(), Counter()
    for text, n in weight.items():
        spoken = {w for *_, w in words[text]}
        with_word.update(dict.fromkeys(spoken, n))
        with_value.update(values[text])
        both.update((v, w) for v in values[text] for w in spoken if len(w) >= 3)
    revealed = defaultdict(set)
    for (value, word), n in both.items():
        information = math.log(total / with_value[value])
        mutual = math.log(n * total / (with_value[value] * with_word[word]))
        if n >= 3 and information > 0 and mutual >= 0.8 * information - 1e-9:
            revealed[value].add(word)
    return {t: [s for s in words[t] if any(s[2] in revealed[v] for v in values[t])] for t in distinct}


def test_revealing_words_equal_a_plain_count(spark):
    # Addresses and names below are invented.
    texts = [prose(i, 40) for i in range(150)] + [prose(5, 40)] * 4
    texts += [f"{prose(200 + i, 12)} Quindlebury, {prose(300 + i, 5)} m{i}@plant.example. QUINDLEBURY {prose(400 + i, 300)}" for i in range(6)]
    texts += [f"Ärztin Zorblat x@one.example {prose(500 + i, 20)}" for i in range(3)]
    texts += [f"Onlyhere y@two.example {prose(600, 20)}"] * 9 + ["Zorblat alone is no secret"]
    want = plain_terms(texts)
    got = personal_data.personal_spans(spark.createDataFrame(rows_with(texts), SCHEMA)).collect()
    found = {r.doc_id: [(s.start, s.stop, s.value) for s in r.spans if s.kind == "term"] for r in got}
    assert found == {i: want[text] for i, text in enumerate(texts)}
    assert {w for spans in found.values() for *_, w in spans} >= {"quindlebury", "zorblat", "ärztin"}
    assert not any(found[i] for i, text in enumerate(texts) if "@" not in text or "two.example" in text)


def test_hidden_values_leave_no_tail(spark):
    # A made-up card number that begins inside a made-up IP address, and letters that change length in lower case.
    texts = ["10.0.0.4 111 1111 1111 1111", "İİ me@mail.example İ"]
    got = {r.doc_id: r.clean for r in personal_data.personal_spans(spark.createDataFrame(rows_with(texts), SCHEMA)).collect()}
    assert got[0] == "[ip]"
    assert got[1] == "İİ [email] İ"
