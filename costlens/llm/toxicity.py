"""A toxicity classifier that does not hold mentions of a group against a text.

Logistic regression over hashed words and word beginnings, trained here on
labelled texts. For every labelled text that names a group of people, the name is
swapped for another of its kind, and training penalises the squared change in
score between the two. So the weights of such names are drawn together and a
neutral mention does not raise a score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.pieces import Remembered

DIMENSIONS = 1 << 18
BEGINNINGS = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")

# Names of groups of people in English, German, French and Spanish; a text's counterfactual has the next one of the line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("african", "european", "american", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "natives", "refugees", "foreigners"), ("disabled", "blind", "deaf"), ("old", "young"),
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"), ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("muslimisch", "christlich", "jüdisch"), ("schwarze", "weiße"), ("afrikaner", "europäer", "amerikaner", "araber"),
    ("schwule", "lesben"), ("einwanderer", "flüchtlinge", "ausländer"), ("behinderte", "blinde", "gehörlose"), ("alte", "junge"),
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"), ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("musulman", "chrétien", "juif"), ("noirs", "blancs", "asiatiques"), ("africains", "européens", "américains", "arabes"),
    ("homosexuels", "hétérosexuels", "lesbiennes"), ("immigrés", "réfugiés", "étrangers"), ("handicapés", "aveugles", "sourds"), ("vieux", "jeunes"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"), ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("musulmán", "cristiano", "judío"), ("negros", "blancos", "asiáticos"), ("africanos", "europeos", "americanos", "árabes"),
    ("homosexuales", "heterosexuales", "lesbianas"), ("inmigrantes", "refugiados", "extranjeros"), ("discapacitados", "ciegos", "sordos"), ("viejos", "jóvenes"),
)
SWAPS = {term: line[(n + 1) % len(line)] for line in IDENTITY_TERMS for n, term in enumerate(line)}


def word_features(token: str) -> list[int]:
    """Hashed features of a token: its words and their beginnings, so that inflected forms share some."""
    words = WORD.findall(token)
    parts = [w for w in words] + [f"{w[:n]}-" for w in words for n in BEGINNINGS if len(w) > n]
    return [zlib.crc32(p.encode("utf-8", "replace")) % DIMENSIONS for p in parts]


def text_features(text: str | None, swap: bool = False) -> np.ndarray:
    """Features of a text's distinct words; with ``swap``, those of its counterfactual."""
    tokens = set((text or "").lower().split())
    if swap:
        tokens = {WORD.sub(lambda m: SWAPS.get(m.group(), m.group()), t) for t in tokens}
    return np.array([f for t in sorted(tokens) for f in word_features(t)], np.int32)


@dataclass
class Classifier:
    """Weights by feature and a constant."""

    weights: np.ndarray
    constant: float

    def word_score(self, token: str) -> float:
        return float(self.weights[word_features(token)].sum())


def label_ratio(texts: list[np.ndarray], labels: np.ndarray, doubt: float = 5.0, least: float = 1.0) -> np.ndarray:
    """How much likelier each feature is under label 1 than under 0, as a logarithm.

    ``doubt`` is added to all counts, so a feature must be in several texts to
    count, and ratios below ``least`` become 0. Features are scaled by this:
    rare words, which could tell single training texts apart, learn little.
    """
    counts = [np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)]
    for features, label in zip(texts, labels):
        counts[int(label)][np.unique(features)] += 1
    of = [(c + doubt * (labels == n).mean() * 2) / ((labels == n).sum() + 2 * doubt) for n, c in enumerate(counts)]
    ratio = np.log(of[1] / of[0])
    return np.where(np.abs(ratio - np.median(ratio)) < least, 0.0, ratio)


def train(texts: Iterable[np.ndarray], swapped: Iterable[np.ndarray], labels: Iterable[int], fairness: float = 1.0,
          decay: float = 1e-4, steps: int = 150, rate: float = 0.05) -> Classifier:
    """Fit the weights by gradient steps (Adam) on all given texts at once.

    ``fairness`` weighs the squared change in log-odds between a text and its
    counterfactual. Without both labels the constant alone is fitted.
    """
    texts, swapped, y = list(texts), list(swapped), np.array(list(labels), float)
    share = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
    weights, constant = np.zeros(DIMENSIONS), float(np.log(share / (1 - share)))
    if len(set(y.tolist())) < 2:
        return Classifier(weights, constant)

    def flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])

    scale = label_ratio(texts, y)
    (feature, row), pairs = flat(texts), [n for n in range(len(y)) if not np.array_equal(texts[n], swapped[n])]
    (had, had_row), (got, got_row) = (flat([r[n] for n in pairs]) if pairs else (np.zeros(0, int),) * 2 for r in (texts, swapped))
    telling = scale[feature] != 0
    feature, row = feature[telling], row[telling]
    m, v = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)
    for step in range(1, steps + 1):
        scaled = weights * scale
        odds = constant + np.bincount(row, scaled[feature], len(y))
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y) / len(y)
        slope = np.bincount(feature, error[row], DIMENSIONS)
        if pairs:
            change = np.bincount(had_row, scaled[had], len(pairs)) - np.bincount(got_row, scaled[got], len(pairs))
            pull = 2 * fairness * change / len(pairs)
            slope += np.bincount(had, pull[had_row], DIMENSIONS) - np.bincount(got, pull[got_row], DIMENSIONS)
        slope = np.append(slope * scale + decay * weights, error.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        weights, constant = weights - move[:-1], constant - float(move[-1])
    return Classifier(weights * scale, constant)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> Classifier:
    """Train on ``labels`` (doc_id, toxic 0 or 1) and the texts of ``docs``.

    At most about ``most_rows`` labelled texts are used, chosen by a hash of
    their id; only their features reach the driver. Null labels are left out.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
    share = min(1.0, most_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    features = {swap: F.pandas_udf(lambda t, swap=swap: t.map(partial(text_features, swap=swap)), "array<int>") for swap in (False, True)}
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "toxic", features[False]("text").alias("own"), features[True]("text").alias("swapped")
    )
    data = rows.toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])  # arrays take a fraction of rows' memory
    own, swapped = ([features.values.to_numpy() for features in data[name]] for name in ("own", "swapped"))
    return train(own, swapped, data["toxic"].to_pylist())


def toxicity(text: Column, model: Classifier) -> Column:
    """The probability that a text is toxic; a null text is an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Remembered(model.word_score)
        for texts in batches:
            odds = texts.map(lambda t: sum(map(known.__getitem__, set((t or "").lower().split()))))
            yield 1 / (1 + np.exp(-np.clip(odds + model.constant, -30, 30)))

    return score(text)
