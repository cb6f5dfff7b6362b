"""Quality counts against plain text handling, the line model against all labelings."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from curbside.llm import line_quality as lq
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered), failed


def menu(seed: int) -> str:
    """A made-up page menu."""
    return " | ".join(w.capitalize() for w in prose(seed, 30).split())


def paragraph(seed: int) -> str:
    return ". ".join(s.capitalize() for s in (prose(seed, 12), prose(seed + 1, 9))) + "."


def test_counts_equal_plain_text_handling(spark, odd_docs, no_docs):
    line = prose(4, 12)
    texts = [f"{line}\n{line}\n\n \n{line} ", "é ü # a\x85b\n\n", "\n\n", "a b c d e a b c d e x", "x\r\ny\r\nx\r\n", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for table in (docs, odd_docs):
        want = sorted((r.doc_id, *plain_counts(r.text)) for r in table.collect())
        assert sorted(tuple(r)[:7] for r in lq.with_quality(table, None).collect()) == want
    assert lq.with_quality(no_docs, None).count() == 0


def test_labels_are_the_best_of_all_labelings():
    draw = np.random.default_rng(2)
    for _ in range(50):
        model = lq.LineModel(np.zeros(9), np.ones(9), draw.normal(size=10), draw.normal(size=(2, 2)))
        lines = draw.normal(size=(6, 9))
        scores = model.line_scores(lines)

        def total(labels):
            return sum(s[x] for s, x in zip(scores, labels, strict=True)) + sum(model.moves[p] for p in itertools.pairwise(labels))

        best = max(itertools.product((0, 1), repeat=6), key=total)
        assert model.labels(lines).tolist() == list(best)


def test_the_gradient_is_the_slope_of_the_likelihood():
    draw = np.random.default_rng(8)
    data = [(draw.normal(size=(n, 3)), n % 2) for n in (1, 2, 4, 4, 3)]
    weights, moves = draw.normal(size=3), draw.normal(size=(2, 2))

    def likelihood(weights, moves):
        value = 0.0
        for lines, label in data:
            def score(labels):
                return sum(line @ weights * x for line, x in zip(lines, labels, strict=True)) + sum(moves[p] for p in itertools.pairwise(labels))

            every = [score(x) for x in itertools.product((0, 1), repeat=len(lines))]
            value += score([label] * len(lines)) - np.logaddexp.reduce(every)
        return value / sum(len(lines) for lines, _ in data)

    by_weight, by_move = lq.Stretches(data).gradient(weights, moves)
    for i, step in enumerate(np.eye(3) * 1e-6):
        assert abs((likelihood(weights + step, moves) - likelihood(weights - step, moves)) / 2e-6 - by_weight[i]) < 1e-6
    for i, step in enumerate(np.eye(4).reshape(4, 2, 2) * 1e-6):
        assert abs((likelihood(weights, moves + step) - likelihood(weights, moves - step)) / 2e-6 - by_move.flat[i]) < 1e-6


def test_unseen_documents_are_judged_by_their_lines(spark):
    draw = random.Random(1)
    texts = []
    for i in range(300):
        makers = [paragraph if i % 2 else menu] * draw.randint(2, 6)
        texts.append((i, "\n".join(make(1000 * i + 10 * k) for k, make in enumerate(makers)), i % 2))
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = lq.learned_line_model(rows.where("doc_id < 200"), rows.drop("text"))
    judged = lq.with_quality(rows.where("doc_id >= 200"), model).collect()
    assert all(r.kept == bool(r.doc_id % 2) for r in judged)
    assert lq.learned_line_model(rows, rows.where("quality = 1")) is None


def test_a_mixed_text_has_its_share_of_content(spark):
    documents = [(lq.line_facts((paragraph if i % 2 else menu)(i * 50).encode()).features, i % 2) for i in range(100)]
    model = lq.fit_line_model(documents)
    text = "\n".join([paragraph(1)] * 1 + [paragraph(40), paragraph(80), menu(3), menu(9)])
    row = lq.with_quality(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert 0.0 <= row.content_share <= 1.0 and row.kept == (row.content_share >= 0.5)
