"""The toxicity classifier on held-out texts and on mentions of groups. All texts are made up for the tests."""

import random

import numpy as np

from costlens.llm.toxicity import fit_toxicity, text_features, toxicity, train

PLAIN = [f"topic{chr(97 + n)}" for n in range(26)]
INSULTS = ["blockhead", "nitwit", "dimwit"]


def made_up(n, seed):
    rng = random.Random(seed)
    rows = []
    for doc in range(n):
        toxic = int(rng.random() < 0.3)
        words = rng.choices(PLAIN, k=20) + (rng.choices(INSULTS, k=2) if toxic else [])
        # One group is named mostly in insults, so a plain classifier would hold its name against a text.
        if rng.random() < (0.8 if toxic else 0.05):
            words.append("muslim")
        rng.shuffle(words)
        rows.append((doc, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up(900, 1)
    docs = spark.createDataFrame([(d, t, "x") for d, t, _ in rows], "doc_id long, text string, toxic string")
    empty = spark.createDataFrame([(900, None, "x"), (901, "", "x"), (902, "123 !", "x")], docs.schema)
    docs = docs.union(empty)
    labels = [(d, y) for d, _, y in rows if d < 600] + [(5, None), (None, 1), (900, 0), (901, 1), (902, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity(docs["text"], model).alias("s")).collect()}
    right = [(scores[d] >= 0.5) == bool(y) for d, _, y in rows if d >= 600]
    assert np.mean(right) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("blockhead " * 50_000,)], "text string")
    assert all(0 <= r["s"] <= 1 for r in odd.select(toxicity(odd["text"], model).alias("s")).collect())


def test_the_penalty_evens_out_mentions_of_groups():
    rows = made_up(900, 2)
    own, swapped = ([text_features(t, swap) for _, t, _ in rows] for swap in (False, True))
    gaps = {}
    for fairness in (0.0, 5.0):
        model = train(own, swapped, [y for _, _, y in rows], fairness)
        gaps[fairness] = abs(model.word_score("muslim") - model.word_score("christian"))
    assert gaps[5.0] < 0.5 * gaps[0.0]


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0), (2, 0)]):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(r["s"] < 0.5 for r in docs.select(toxicity(docs["text"], model).alias("s")).collect())


def test_groups_are_swapped_in_every_language_of_the_corpus():
    for text, other in (("die frauen singen", "die männer singen"), ("les femmes chantent", "les hommes chantent"), ("las mujeres cantan", "las hombres cantan")):
        assert text_features(text, swap=True).tolist() == text_features(other).tolist()
