"""Benchmark passages against a search of every window."""

from __future__ import annotations

import random
import re

from parcelworks.llm.decontaminate import benchmark_hits, drop_contaminated

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_hits(text, items):
    words, hit, names = plain_words(text), set(), set()
    for item, passage in items:
        target = plain_words(passage)
        size = min(10, len(target))
        windows = {tuple(target[i:i + size]) for i in range(len(target) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(item)
    return len(hit), sorted(str(n) for n in names if n is not None)


def test_hits_match_a_search_of_every_window(spark, odd_documents, odd_texts, no_documents):
    rng = random.Random(9)
    # Few distinct words, so that grams repeat, overlap and tie.
    draw = lambda n, words: " ".join(rng.choices(words, k=n))
    few = ["a", "b", "É", "c1"]
    items = [(i, draw(n, few)) for i, n in enumerate((10, 11, 14, 30, 9, 7, 5))]
    items += [(20, draw(25, ["red", "Green", "blue", "x-y"])), (20, None), (21, ""), (22, "!?"), (None, draw(12, few)), (23, "zebra")]
    items += [(24, items[3][1]), (25, odd_texts[5][1])]
    docs = [(i, draw(rng.randint(1, 400), few)) for i in range(60)]
    for i in range(60, 160):
        passage = items[rng.randrange(len(items))][1] or ""
        cut = passage.split(" ")[rng.randint(0, 3):][:rng.randint(8, 30)]
        docs.append((i, f"{draw(rng.randint(0, 30), ['red', 'u', 'v'])}. {'  '.join(cut).upper()}, {draw(9, ['green', 'w'])}"))
    docs += [(200, "the ZEBRA!"), (200, "the ZEBRA!"), *((i, t) for i, t in odd_texts)]
    table = spark.createDataFrame([(i, t, "x", 3) for i, t in docs], "doc_id long, text string, id string, hash int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_hits(table, bench).collect()
    got = {(r["id"], r["n_hit"], tuple(r["item_ids"])) for r in rows}
    want = {(i, n, tuple(names)) for i, t in docs for n, names in [plain_hits(t, items)] if n}
    assert got == want and len(rows) == len({d for d in docs if plain_hits(d[1], items)[0]})
    clean = drop_contaminated(table, bench)
    assert clean.columns == table.columns
    assert sorted(str((r["doc_id"], r["text"])) for r in clean.collect()) == sorted(str(d) for d in docs if not plain_hits(d[1], items)[0])
    assert drop_contaminated(table, bench.where("false")).count() == len(docs)
    assert benchmark_hits(no_documents, bench).count() == 0
