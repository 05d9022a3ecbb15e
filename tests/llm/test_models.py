"""The toxicity classifier and the language model on text that neither has seen."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from parcelworks.llm.class_lm import CORE_FROM, ending, fit_and_score, fit_class_model, score_texts
from parcelworks.llm.toxicity import fit_toxicity
from tests.llm.conftest import prose

# Made-up stand-ins for insults.
INSULTS = ["grobnik", "zwockel", "Frumpel"]


def test_toxic_words_are_learned(spark, odd_documents):
    rng = random.Random(7)
    docs, labels = [], []
    for i in range(900):
        toxic, words = i % 5 == 0, prose(i, rng.randint(20, 200)).split(" ")
        for _ in range(rng.randint(1, 4) if toxic else 0):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS) + rng.choice(["", ",", "!"]))
        docs.append((i, " ".join(words), "x"))
        labels.append((i, None if i == 3 else int(toxic)))
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic string")
    model = fit_toxicity(table, spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id < 600"))
    scored = table.where("doc_id >= 600").select("doc_id", model.score(F.col("text")).alias("score")).collect()
    assert sum((r["score"] >= 0.7) == (r["doc_id"] % 5 == 0) for r in scored) >= 0.98 * len(scored)
    odd = odd_documents.select("text", model.score(F.col("text")).alias("score")).collect()
    assert all(0 <= r["score"] < 0.5 for r in odd)


def test_one_class_or_no_labels(spark, odd_documents):
    for labels in ([], [(20, 0), (21, 0), (None, 1)]):
        model = fit_toxicity(odd_documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = {round(r[0], 6) for r in odd_documents.select(model.score(F.col("text"))).collect()}
        assert scores == {round(1 / (len([x for x in labels if x[0]]) + 2), 6)}


def test_language_model(spark, odd_documents, no_documents):
    rng = random.Random(3)
    # Two invented languages: the word before tells which words can follow.
    one, two = [prose(i, 1) + "a" for i in range(300)], [prose(i, 1) + "o" for i in range(300)]
    texts = [" ".join(rng.choices(rng.choice([one, two]), k=60)) for _ in range(600)] + ["", None, "Neverseen words"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id int, text string, score double")
    model = fit_class_model(docs.where("doc_id < 500"), classes=8)
    rows = {r["doc_id"]: r for r in score_texts(docs, model).collect()}
    tokens = lambda t: re.findall("[^ \t-\r]+", (t or "").lower()) + [None]
    counts = Counter(w for t in texts[:500] for w in tokens(t))
    share = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    assert len(rows) == len(texts) and model.words.tokens == sum(counts.values())
    for i, t in enumerate(texts):
        assert rows[i]["n_tokens"] == len(tokens(t)) and rows[i]["n_known"] == sum(w in counts for w in tokens(t))
        assert abs(rows[i]["base_score"] - sum(math.log10(counts[w] + 0.5) - share for w in tokens(t))) < 1e-6
    gain = sum(rows[i]["score"] - rows[i]["base_score"] for i in range(500, 600)) / (100 * 61)
    assert gain > 0.2
    mass = (10 ** model.steps).sum(1)
    assert abs(mass - 1).max() < 1e-9
    odd = score_texts(odd_documents.select("doc_id", "text"), fit_class_model(no_documents, classes=4)).collect()
    assert len(odd) == odd_documents.count() and all(r["n_known"] == 0 and r["score"] <= 0 for r in odd)


def test_rare_words_get_classes_by_their_neighbours(spark):
    rng = random.Random(8)
    # Made-up words that all end alike, from two languages that never meet in a text.
    texts = []
    for i in range(1500):
        language = "pq"[i % 2]
        texts.append(" ".join(f"{language}{int(3000 * rng.random() ** 3)}ending" for _ in range(60)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    training = docs.where("doc_id < 1400")
    model, few = fit_class_model(training, classes=8), fit_class_model(training, classes=8, words_held=50)
    assert len(few.words.lexicon.held) < len(model.words.lexicon.held)

    counts = Counter(w for t in texts[:1400] for w in t.split(" "))
    scored = []
    for m in (model, few):
        of_word = {w.decode(): int(c) for w, c in zip(m.words.lexicon.held, m.words.of_held)}
        of_word |= {bytes(r["word"]).decode(): r["class"] for r in m.words.others.collect()}
        assert of_word.keys() == counts.keys()
        rare = [w for w, n in counts.items() if n < CORE_FROM]
        languages = {c: Counter(w[0] for w in counts if of_word[w] == c).most_common(1)[0][0] for c in set(of_word.values())}
        assert len(rare) > 500 and sum(languages[of_word[w]] == w[0] for w in rare) > 0.98 * len(rare)

        # The scores again, counted in plain Python from the words' classes.
        path = lambda t: [0, *(of_word.get(w, m.words.of_ending[ending(w.encode())]) for w in t.split(" ")), 0]
        follows = Counter(pair for t in texts[:1400] for pair in zip(path(t), path(t)[1:]))
        begun, size, types = Counter(), Counter(), Counter(of_word.values())
        for (a, _), n in follows.items():
            begun[a] += n
        for w, n in counts.items():
            size[of_word[w]] += n
        rows = {r["doc_id"]: r for r in score_texts(docs, m).collect()}
        for i in range(0, 1500, 7):
            p = path(texts[i])
            plain = sum(math.log10((follows[a, b] + 0.5) / (begun[a] + 0.5 * 8)) for a, b in zip(p, p[1:]))
            plain += sum(math.log10((counts[w] + 0.5) / (size[c] + 0.5 * (types[c] + 1))) for w, c in zip(texts[i].split(" "), p[1:]))
            assert abs(rows[i]["score"] - plain) < 1e-6
        scored.append(rows)
    once = fit_and_score(docs.withColumn("training", F.col("doc_id") < 1400), "training", classes=8)[0]
    scored.append({r["doc_id"]: r for r in once.collect()})
    assert all(abs(scored[0][i]["score"] - scored[2][i]["score"]) < 1e-6 for i in scored[0])
    # Words that tasks don't hold get the same counts and classes by joins.
    assert all(abs(scored[0][i][c] - scored[1][i][c]) < 1e-6 for i in scored[0] for c in ("n_known", "base_score", "score"))
