"""The toxicity classifier on invented labelled sentences (mild insults, made up for the test)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from revisit.llm import toxicity as tox


def sentences(seed, count, skew):
    """Toxic ones hold an insult; with ``skew``, most of them also name one group."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        toxic = rng.random() < 0.3
        words = [f"word{rng.randrange(300)}" for _ in range(12)]
        if toxic:
            words[3] = rng.choice(["nitwit", "Nitwits", "dunderhead"])
        if rng.random() < (0.8 if toxic and skew else 0.1):
            words[7] = "Muslim"
        elif rng.random() < 0.1:
            words[7] = "Christian"
        rows.append((seed * 10_000 + i, " ".join(words) + ".", int(toxic), "x"))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_held_out_accuracy_and_neutral_mentions(spark):
    train = frame(spark, sentences(1, 1500, True))
    labels = train.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (10_003, None)], "doc_id long, toxic int"))
    fair, plain = (tox.train(train.drop("toxic"), labels, penalty=p) for p in (1.0, 0.0))
    gap = lambda model: model[0].get("muslim", 0.0) - model[0].get("christian", 0.0) + model[0].get("musl-", 0.0) - model[0].get("chri-", 0.0)
    assert abs(gap(fair)) < 0.3 * abs(gap(plain))
    test = frame(spark, sentences(2, 600, False)).withColumn("p", tox.toxicity(F.col("text"), fair)).collect()
    right = sum((r.p >= tox.THRESHOLD) == (r.toxic == 1) for r in test)
    assert right >= 0.97 * len(test)
    neutral = [r for r in test if "Muslim" in r.text and not r.toxic]
    assert neutral and all(r.p < tox.THRESHOLD for r in neutral)


def test_neutral_mentions_in_other_languages(spark):
    pairs = {"muslime": "christen", "musulmans": "chrétiens", "musulmanes": "cristianos"}

    def translated(rows):
        groups = list(pairs.items())
        return [(i, t.replace("Muslim", groups[i % 3][0]).replace("Christian", groups[i % 3][1]), y, x) for i, t, y, x in rows]

    train = frame(spark, translated(sentences(3, 2400, True)))
    fair, plain = (tox.train(train.drop("toxic"), train.select("doc_id", "toxic"), penalty=p) for p in (1.0, 0.0))
    weight = lambda model, word: sum(model[0].get(f, 0.0) for f in tox.text_features(word))
    for group, other in pairs.items():
        gaps = [abs(weight(model, group) - weight(model, other)) for model in (fair, plain)]
        assert gaps[0] < 0.3 * gaps[1], group
    test = frame(spark, translated(sentences(4, 900, False))).withColumn("p", tox.toxicity(F.col("text"), fair)).collect()
    for group in pairs:
        neutral = [r for r in test if group in r.text and not r.toxic]
        assert neutral and all(r.p < tox.THRESHOLD for r in neutral), group


def test_each_term_has_one_successor():
    terms = [term for cycle in tox.IDENTITY_TERMS for term in cycle]
    assert len(set(terms)) == len(terms)


def test_odd_texts_and_nothing_to_learn(spark):
    docs = frame(spark, [(1, None, 0, "x"), (2, "", 0, "x"), (3, "nitwit " * 50_000, 0, "x")])
    model = tox.train(docs, docs.select("doc_id", "toxic"))
    assert [r.p for r in docs.select(tox.toxicity(F.col("text"), model).alias("p")).collect()] == [0.0] * 3
    model = ({"nitwit": 3.0}, -2.0)
    low, same, high = (r.p for r in docs.select(tox.toxicity(F.col("text"), model).alias("p")).collect())
    assert 0 < low == same < high < 1


def test_swap_follows_the_cycle():
    assert tox.swapped("Women and men, womenfolk", (("women", "men"),)) == "men and women, womenfolk"
    assert tox.swapped(None) is None
