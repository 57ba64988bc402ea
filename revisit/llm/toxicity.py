"""Toxicity scores from a counterfactual-regularised classifier.

A logistic model over words and word beginnings is fitted on labelled texts.
Each labelled text that names an identity group is paired with a copy in which
the group's terms are swapped for the next ones of their cycle, and the squared
change of the text's score is part of the loss.  So a group's name alone moves a
score little, whatever company it keeps in the labelled texts.

Which words and beginnings the model sees is decided by counts over all sampled
texts, computed by Spark; the fit itself runs on the driver over at most
``MOST_LABELLED`` texts and ``MOST_FEATURES`` features.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.sources.storage import RunFolder
from revisit.sources.tables import read_table

# Bounds of the sample that the classifier is fitted on.
MOST_LABELLED = 20_000
MOST_FEATURES = 4_000
# Endings of German adjectives.
_ENDINGS = ("e", "em", "en", "er", "es")
# Cycles of identity terms; each term is swapped for the next one of its cycle.  A
# term that several languages share stands in one cycle only.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("immigrant", "native", "refugee"),
    ("immigrants", "natives", "refugees"),
    ("disabled", "deaf", "blind"),
    # German
    ("frauen", "männer"),
    ("frau", "mann"),
    ("christ", "jude"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("muslimin", "christin", "jüdin", "buddhistin", "atheistin"),
    ("musliminnen", "christinnen", "jüdinnen", "buddhistinnen", "atheistinnen"),
    ("muslimisch", "christlich", "jüdisch", "hinduistisch", "buddhistisch", "atheistisch"),
    *(tuple(s + e for s in ("muslimisch", "christlich", "jüdisch", "hinduistisch", "buddhistisch", "atheistisch")) for e in _ENDINGS),
    *(tuple(s + e for s in ("schwarz", "weiß", "asiatisch")) for e in _ENDINGS),
    ("schwul", "heterosexuell", "lesbisch", "bisexuell"),
    *(tuple(s + e for s in ("schwul", "heterosexuell", "lesbisch", "bisexuell")) for e in _ENDINGS),
    ("einwanderer", "einheimische", "flüchtling"),
    ("einwanderern", "einheimischen", "flüchtlinge", "flüchtlingen"),
    ("behindert", "gehörlos"),
    *(tuple(s + e for s in ("behindert", "gehörlos", "blind")) for e in _ENDINGS),
    # French
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("musulmane", "chrétienne", "juive", "hindoue"),
    ("chrétiennes", "juives", "hindoues"),
    ("noir", "blanc", "asiatique"),
    ("noirs", "blancs", "asiatiques"),
    ("noire", "blanche"),
    ("noires", "blanches"),
    ("homosexuel", "hétérosexuel", "bisexuel"),
    ("homosexuels", "hétérosexuels", "bisexuels"),
    ("homosexuelle", "hétérosexuelle", "lesbienne"),
    ("homosexuelles", "hétérosexuelles", "lesbiennes"),
    ("transgenre", "cisgenre"),
    ("transgenres", "cisgenres"),
    ("immigré", "autochtone", "réfugié"),
    ("immigrés", "autochtones", "réfugiés"),
    ("immigrée", "réfugiée"),
    ("immigrées", "réfugiées"),
    ("handicapé", "sourd", "aveugle"),
    ("handicapés", "sourds", "aveugles"),
    ("handicapée", "sourde"),
    ("handicapées", "sourdes"),
    # Spanish
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("musulmana", "cristiana", "judía", "atea"),
    ("musulmanas", "cristianas", "judías", "ateas"),
    ("negro", "blanco", "asiático"),
    ("negros", "blancos", "asiáticos", "latinos"),
    ("negra", "blanca", "asiática", "latina"),
    ("negras", "blancas", "asiáticas", "latinas"),
    ("homosexual", "heterosexual", "lesbiana"),
    ("homosexuales", "heterosexuales", "lesbianas", "bisexuales"),
    ("transgénero", "cisgénero"),
    ("inmigrante", "nativo", "refugiado"),
    ("inmigrantes", "nativos", "refugiados"),
    ("nativa", "refugiada"),
    ("nativas", "refugiadas"),
    ("discapacitado", "sordo", "ciego"),
    ("discapacitados", "sordos", "ciegos"),
    ("discapacitada", "sorda", "ciega"),
    ("discapacitadas", "sordas", "ciegas"),
)
THRESHOLD = 0.3
# Characters of a word's beginning, which inflected and compound forms share.
_STEM = 4
_WORD = re.compile(r"\w+")


def text_features(text: str | None) -> set[str]:
    """The distinct words of a text, in lower case, and the marked beginnings of longer words."""
    found = set(_WORD.findall(text.lower())) if text else set()
    return found | {word[:_STEM] + "-" for word in found if len(word) > _STEM}


def _successors(terms) -> dict[str, str]:
    return {term: cycle[(i + 1) % len(cycle)] for cycle in terms for i, term in enumerate(cycle)}


def swapped(text: str | None, terms=IDENTITY_TERMS) -> str | None:
    """A text with every identity term replaced by the next one of its cycle (in lower case)."""
    after = _successors(terms)
    return _WORD.sub(lambda m: after.get(m[0].lower(), m[0]), text) if text else text


def _features_only(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["features"] = [sorted(text_features(t)) for t in batch.pop("text")]
        yield batch


def _examples(names: list[str], terms) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Function giving each text's features among ``names``, and those after the identity swap."""
    known = set(names)

    def run(batches):
        for batch in batches:
            texts = batch.pop("text")
            batch["features"] = [sorted(text_features(t) & known) for t in texts]
            # Null where no identity term occurs, so there is nothing to compare.
            batch["other"] = [None if (s := swapped(t, terms)) == t else sorted(text_features(s) & known) for t in texts]
            yield batch

    return run


def _matrix(rows: list, places: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the known features of each row."""
    known = [[places[f] for f in row if f in places] for row in rows]
    return np.repeat(np.arange(len(rows)), [len(k) for k in known]), np.array([c for k in known for c in k], dtype=np.int64)


def fit_weights(
    features: list, labels: np.ndarray, pairs: list, names: list[str], penalty: float = 1.0, decay: float = 3e-4, steps: int = 400
) -> tuple[dict[str, float], float]:
    """Weights and intercept that minimise log loss, counterfactual changes and weight sizes.

    ``pairs`` holds (features, features after the swap) of texts that name an
    identity group; ``penalty`` weighs the mean squared change of their scores.
    """
    places = {name: i for i, name in enumerate(names)}
    row, col = _matrix(features, places)
    first, second = _matrix([p[0] for p in pairs], places), _matrix([p[1] for p in pairs], places)
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    weights, bias = np.zeros(len(names)), np.log(rate / (1 - rate))
    speed, size = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        logit = np.bincount(row, weights[col], len(features)) + bias
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / len(labels)
        slope = np.bincount(col, error[row], len(names)) + decay * weights
        if pairs:
            change = np.bincount(second[0], weights[second[1]], len(pairs)) - np.bincount(first[0], weights[first[1]], len(pairs))
            pull = 2 * penalty * change / len(pairs)
            slope += np.bincount(second[1], pull[second[0]], len(names)) - np.bincount(first[1], pull[first[0]], len(names))
        gradient = np.append(slope, error.sum())
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient**2
        move = 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return {n: float(w) for n, w in zip(names, weights) if w}, float(bias)


def train(docs: DataFrame, labels: DataFrame, terms=IDENTITY_TERMS, penalty: float = 1.0) -> tuple[dict[str, float], float]:
    """Fit on ``labels`` (``doc_id, toxic``; nulls ignored) and the ``text`` of the same ``docs``.

    The sample is the ``MOST_LABELLED`` labelled documents of the lowest hash, so it
    is the same in every run.  Without a toxic and a harmless example there is
    nothing to learn, and every score will be 0.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MOST_LABELLED)
    )
    # The sample's bound is also the bound of what is broadcast.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    labelled = RunFolder(docs.sparkSession, "toxicity").keep(labelled, "labelled")
    toxic, total = labelled.agg(F.sum("toxic"), F.count("toxic")).first()
    if not toxic or toxic == total:
        return {}, float("-inf")
    featured = labelled.mapInPandas(_features_only, "toxic int, features array<string>")
    counts = featured.select("toxic", F.explode("features").alias("name")).groupBy("name").agg(
        F.sum("toxic").alias("with"), F.count("toxic").alias("all")
    )
    expected = F.col("all") * toxic / total
    surprise = (F.col("with") - expected) ** 2 / (expected * (1 - toxic / total))
    names = [r.name for r in counts.where("all > 1").orderBy(surprise.desc(), "name").limit(MOST_FEATURES).collect()]
    swaps = _successors(terms)
    names = sorted({*names, *(f for term in swaps for f in text_features(term))})
    examples = labelled.mapInPandas(_examples(names, terms), "toxic int, features array<string>, other array<string>")
    rows = sorted(examples.collect(), key=lambda r: (r[0], r[1], r[2] or []))
    pairs = [(r[1], r[2]) for r in rows if r[2] is not None]
    return fit_weights([r[1] for r in rows], np.array([r[0] for r in rows], dtype=float), pairs, names, penalty)


def toxicity(text: Column, model: tuple[dict[str, float], float]) -> Column:
    """Probability that a text is toxic, from its whole words; null counts as empty."""
    weights, bias = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        logits = [bias + sum(weights[f] for f in sorted(text_features(t) & weights.keys())) for t in texts]
        with np.errstate(over="ignore"):
            return pd.Series(1 / (1 + np.exp(-np.array(logits, dtype=float))))

    return score(text)


def held_out() -> Column:
    """The fourth of the documents whose labels the model never sees; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (with ``doc_id, text``) scored below the threshold by a model trained on ``labels``."""
    model = train(docs, labels.where(~held_out()))
    return docs.where(toxicity(F.col("text"), model) < THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; held-out ones measure the model."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
