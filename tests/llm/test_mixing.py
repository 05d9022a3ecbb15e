"""Hierarchical budgets against a plain water-filling, and the documents chosen from them."""

from __future__ import annotations

import random
from collections import defaultdict

from parcelworks.llm.mixing import leaf_budgets, mix_sources

WEIGHTS = {("a",): 3.0, ("b",): 1.0, ("a", "en"): 2.0, ("b", None): 0.5, ("a", "en", "s1"): 0.0}


def fill(budget, children):
    """Split a budget over ``{name: (capacity, weight)}``, filling up what runs short first."""
    got, open_ = dict.fromkeys(children, 0.0), {n for n, (_, w) in children.items() if w > 0}
    while open_:
        total = sum(children[n][1] for n in open_)
        short = {n for n in open_ if children[n][0] <= budget * children[n][1] / total}
        for n in short or open_:
            got[n] = children[n][0] if short else budget * children[n][1] / total
        if not short:
            break
        budget -= sum(children[n][0] for n in short)
        open_ -= short
    return got


def plain_budgets(leaves, budget, epochs, path=()):
    depth = len(path)
    children = defaultdict(float)
    for leaf, tokens in leaves.items():
        if leaf[:depth] == path:
            # Nobody may take what lies under a weight of 0.
            usable = all(WEIGHTS.get(leaf[:d + 1], 1.0) for d in range(3))
            children[leaf[:depth + 1]] += tokens * epochs * usable
    shares = fill(budget, {c: (cap, WEIGHTS.get(c, 1.0)) for c, cap in children.items()})
    if depth == 2:
        return shares
    return {k: v for c, share in shares.items() for k, v in plain_budgets(leaves, share, epochs, c).items()}


def test_budgets(spark):
    rng = random.Random(2)
    leaves = {(d, l, s): rng.choice([0, 5, 100, 3000]) for d in "ab" for l in ("en", "fr", None) for s in ("s1", "s2", "s3")}
    supply = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, lang string, source string, tokens long")
    for budget, epochs in ((1000, 1), (9000, 1), (20000, 3), (10 ** 6, 2), (0, 1)):
        rows = leaf_budgets(supply, ["domain", "lang", "source"], WEIGHTS, budget, epochs).collect()
        want = plain_budgets(leaves, float(budget), epochs)
        assert len(rows) == len(leaves)
        for r in rows:
            assert abs(r["budget"] - want[r["domain"], r["lang"], r["source"]]) < 1e-6


def test_no_budget_is_lost_on_branches_of_weight_zero(spark):
    supply = spark.createDataFrame([("a", "x", 1000), ("a", "y", 20), ("b", "z", 1000)], "domain string, source string, tokens long")
    got = {r["source"]: r["budget"] for r in leaf_budgets(supply, ["domain", "source"], {("a", "x"): 0.0}, 120, 1).collect()}
    assert got == {"x": 0, "y": 20, "z": 100}


def test_largest_budget_without_repeats(spark):
    docs = spark.createDataFrame([(i, "a" if i < 30 else "b", 10) for i in range(100)], "id int, domain string, tokens int")
    rows = mix_sources(docs, ["domain"], {("a",): 1.0, ("b",): 1.0}, budget_share=None, max_epochs=1)
    assert {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()} == {"a": 30, "b": 30}
    assert mix_sources(docs.where("false"), ["domain"], {}, budget_share=None).count() == 0


def test_chosen_documents(spark):
    rng = random.Random(5)
    docs = [(i, "big" if i % 3 else "small", rng.randint(0, 50)) for i in range(9000)] + [(None, None, 7), (9001, None, None), (9001, None, 4)]
    table = spark.createDataFrame(docs, "doc long, source string, n int")
    rows = mix_sources(table, ["source"], {("small",): 3.0}, max_epochs=2, id_col="doc", tokens_col="n").collect()
    assert len({(r["id"], r["epoch"]) for r in rows}) == len(rows)
    total, read, supply = sum(d[2] or 0 for d in docs), defaultdict(int), defaultdict(int)
    for r in rows:
        read[r["source"]] += r["tokens"]
    for _, source, n in docs:
        supply[source] += n or 0
    want = fill(float(total), {"big": (2 * supply["big"], 1.0), "small": (2 * supply["small"], 3.0), None: (2 * supply[None], 1.0)})
    assert all(want[s] - 50 <= read[s] <= want[s] + 1 for s in want)
    epochs = defaultdict(set)
    for r in rows:
        epochs[r["id"]].add(r["epoch"])
    assert all(e in ({0}, {0, 1}) for e in epochs.values())
    again = mix_sources(table.repartition(7), ["source"], {("small",): 3.0}, max_epochs=2, id_col="doc", tokens_col="n").collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert mix_sources(table.where("false"), ["source"], {}, id_col="doc", tokens_col="n").count() == 0
