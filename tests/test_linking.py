"""Spelling groups against a comparison of all pairs on small made-up names."""

from __future__ import annotations

import itertools
import random
import re

from curbside.operators.linking import linked_groups, spelling_groups
from curbside.plans.rankings import street_name_clusters


def shortened(a: str, b: str) -> bool:
    return any(
        re.fullmatch(re.escape(a[: m.start() + 1]) + r"[^\W\d_]+" + re.escape(a[m.end() - 1 :]), b)
        for m in re.finditer(r"[^\W\d_](?='[^\W\d_])(..)", a)
    )


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def mistyped(a: str, b: str, n: int, m: int) -> bool:
    x, y = a.split(" "), b.split(" ")
    if len(x) != len(y) or max(n, m) < 10 * min(n, m):
        return False
    differing = [(v, w) for v, w in zip(x, y, strict=True) if v != w]
    return len(differing) == 1 and all(
        len(w) >= 6 and not re.search("[0-9]", w) for w in differing[0]
    ) and one_apart(*differing[0])


def plain_groups(counts: dict[str, int]) -> dict[str, tuple[str, int]]:
    group = {k: {k} for k in counts}
    for a, b in itertools.combinations(counts, 2):
        if shortened(a, b) or shortened(b, a) or mistyped(a, b, counts[a], counts[b]):
            joined = group[a] | group[b]
            for k in joined:
                group[k] = joined
    return {k: (min(g, key=lambda x: (-counts[x], x)), sum(counts[x] for x in g)) for k, g in group.items()}


def found(spark, counts):
    table = spark.createDataFrame(list(counts.items()), "street string, n long")
    return {r.street: (r.cluster_name, r.cluster_rows) for r in spelling_groups(table, "street", "n").collect()}


def test_groups_are_those_of_all_pairs(spark):
    draw = random.Random(2)
    names = ["BROADWAY", "LEXINGTON AVE", "E 12TH ST", "E 13TH ST", "QUEENS BOULEVARD", "ST NICHOLAS AVE", "CALLE PEQUEÑA"]
    counts = {name: draw.randint(50, 900) for name in names}
    for name in names * 25:
        i, letter = draw.randrange(len(name)), draw.choice("ABQÑ'")
        changed = draw.choice([name[:i] + name[i + 1 :], name[:i] + letter + name[i:], name[:i] + letter + name[i + 1 :],
                               name[:i] + "'" + name[i + draw.randint(1, 6) :]])
        if changed.strip() == changed and "  " not in changed and changed:
            counts.setdefault(changed, draw.choice([1, 2, 5, 40, 70]))
    assert found(spark, counts) == plain_groups(counts)


def test_short_forms_join_and_numbered_streets_stay_apart(spark):
    counts = {"BROADWAY": 90, "B'WAY": 80, "BROADWY": 9, "E 12TH ST": 100, "E 13TH ST": 5, "O'BRIEN": 3, "'": 1, "A'": 2}
    groups = found(spark, counts)
    assert {k for k, g in groups.items() if g == ("BROADWAY", 179)} == {"BROADWAY", "B'WAY", "BROADWY"}
    assert all(groups[k] == (k, counts[k]) for k in ("E 12TH ST", "E 13TH ST", "O'BRIEN", "'", "A'"))
    assert found(spark, {}) == {}


def test_long_chains_and_stars_are_one_group_each(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    star = [("hub", f"s{i}") for i in range(200)]
    links = spark.createDataFrame(random.Random(1).sample(chain + star, 260), "a string, b string")
    groups = {r.key: r.group for r in linked_groups(links).collect()}
    assert {groups[f"c{i:03}"] for i in range(61)} == {"c000"} and {groups["hub"], *(groups[f"s{i}"] for i in range(200))} == {"hub"}


def test_every_street_keeps_its_tickets(spark, odd_dir):
    rows = street_name_clusters(spark, odd_dir).collect()
    assert len({r.street_key for r in rows}) == len(rows)
    totals = {r.cluster_name: r.cluster_tickets for r in rows}
    assert sum(totals.values()) == sum(r.tickets for r in rows)
    assert next(r for r in rows if r.street_key == "B'WAY").cluster_name == "BROADWAY"
