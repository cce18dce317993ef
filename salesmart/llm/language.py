"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import text_parts

FEATURES = 2 ** 12
CENTROIDS = 4
# Training texts a language, about, and languages at most (the most frequent ones).
TEXTS_A_LANGUAGE = 500
MOST_LANGUAGES = 500
# A text is accepted down to this share of the lowest similarity seen in training.
REACH = 0.25
UNKNOWN = "und"

# ASCII bytes other than letters count as blanks.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class Model:
    """Weights of the n-grams, unit centroids, each centroid's language and lowest accepted similarity."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    lowest: np.ndarray


def counts(text: str) -> np.ndarray:
    """Hashed counts of the letter trigrams of a whole text; blanks only mark the ends of words."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b" ", np.uint8)
    if len(data) < 3:
        return np.zeros(FEATURES, np.float32)
    middle = data[1:-1]
    code = (data[:-2].astype(np.uint32) << 16) | (middle.astype(np.uint32) << 8) | data[2:]
    slots = (code[middle != 32] * np.uint32(2654435761)) >> np.uint32(20)
    return np.bincount(slots, minlength=FEATURES).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def vectors(texts, weights: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors, with logarithmic term frequencies."""
    return unit(np.log1p(np.stack([counts(text) for text in texts])) * weights)


def clustered(rows: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Unit centroids of the rows by spherical k-means, started from rows far apart."""
    chosen = [int(np.argmax(rows @ rows.mean(axis=0)))]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(np.argmin((rows @ rows[chosen].T).max(axis=1))))
    centroids = rows[chosen]
    for _ in range(steps):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = unit(np.stack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else centroids[i]
                                   for i in range(len(centroids))]))
    return centroids


def train(docs: DataFrame, texts: int = TEXTS_A_LANGUAGE) -> Model:
    """Learn from a bounded sample of the ``docs(doc_id, text, lang)`` that have a language and a letter.

    The sample takes about ``texts`` documents of each language, chosen by a hash of the doc_id.
    Without any labelled document, the model knows no language and accepts nothing.
    """
    labelled = docs.where("lang is not null and doc_id is not null")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    if not sizes:
        return Model(np.ones(FEATURES, np.float32), np.zeros((0, FEATURES), np.float32), [], np.zeros(0))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], int(1e6 * min(1.0, texts / r["count"])))])
    sample = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")])
              .where(F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text").toPandas())
    sample = sample.sort_values(["lang", "doc_id"], ignore_index=True)
    if not len(sample):
        return Model(np.ones(FEATURES, np.float32), np.zeros((0, FEATURES), np.float32), [], np.zeros(0))
    found = np.stack([counts(text) for text in sample["text"]])
    weights = (np.log((1 + len(found)) / (1 + (found > 0).sum(axis=0))) + 1).astype(np.float32)
    rows = unit(np.log1p(found) * weights)
    centroids, languages, lowest = [], [], []
    for lang, own in sample.groupby("lang").indices.items():
        mine = clustered(rows[own], CENTROIDS)
        centroids.append(mine)
        languages += [lang] * len(mine)
        lowest += [REACH * float((rows[own] @ mine.T).max(axis=1).min())] * len(mine)
    return Model(weights, np.concatenate(centroids), languages, np.array(lowest))


def classifier(model: Model):
    """A function of a text column that gives ``struct(lang, score, accepted)``.

    ``lang`` is the language of the nearest centroid, ``score`` the cosine to
    it. ``accepted`` is false for texts farther away than the language's
    training texts reach. Null texts and texts without a letter are ``und``
    with score 0 and not accepted.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        lang, score, accepted = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        for first, length in text_parts(texts) if model.languages else ():
            part = texts.slice(first, length).to_pylist()
            known = [i for i, text in enumerate(part) if text is not None and any(map(str.isalpha, text))]
            for start in range(0, len(known), 256):
                rows = known[start:start + 256]
                cosines = vectors([part[i] for i in rows], model.weights) @ model.centroids.T
                best = cosines.argmax(axis=1)
                found = np.clip(cosines[np.arange(len(rows)), best], 0, 1).astype(float)
                for i, own, near, enough in zip(rows, best, found, found >= model.lowest[best]):
                    lang[first + i], score[first + i], accepted[first + i] = model.languages[own], near, enough
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)],
                                          ["lang", "score", "accepted"])

    return nearest
