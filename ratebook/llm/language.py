"""Language of whole documents by a string kernel.

Two texts are as alike as the character n-grams of one to ``MAX_N`` letters that occur
in both (a blended-spectrum presence kernel, normalised by length). Comparing with all
training texts would cost too much, so the Nyström method describes a text by its
kernel values with a few landmark texts. One-versus-rest ridge regression on those
values gives a score per language. Scoring is one matrix product per batch of texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.llm.runtime import held, ship_package

UNKNOWN = "und"
MAX_N = 3
SLOTS = 1 << 14
TRAINING_TEXTS = 300
CHOOSING_GROUPS = 256
LANDMARKS = 32
ALL_TRAINING_TEXTS = 60_000
ALL_LANDMARKS = 2_048
RIDGE = 1e-3
BATCH = 256
_FACTORS = (1, 2654435761, 40503)


class LanguageModel(NamedTuple):
    """Languages, and the matrix from present n-grams to landmark kernels to scores."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray


def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return held("language", "letters", lambda: np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))


def present_ngrams(text: str | None) -> np.ndarray | None:
    """Slots of a whole text's n-grams, 1 where present; null if it has no letter.

    Case is folded, and everything between two words counts as one blank.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return None
    points = np.where(letter, points, 32)
    points = points[letter | np.append(True, letter[:-1])].astype(np.uint64)
    found = np.zeros(SLOTS, np.float32)
    code = np.zeros(len(points), np.uint64)
    for n in range(1, MAX_N + 1):
        if len(points) < n:
            break
        code = (code[:len(points) - n + 1] + np.uint64(n)) * np.uint64(_FACTORS[1]) + points[n - 1:] * np.uint64(_FACTORS[2])
        found[((code ^ (code >> np.uint64(29))) * np.uint64(_FACTORS[1]) >> np.uint64(20)) % np.uint64(SLOTS)] = 1
    return found


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def ngram_marks(text: Column) -> Column:
    """``present_ngrams`` of a text column, one bit each; null without a letter."""

    @F.arrow_udf("binary")
    def marks(texts: pa.Array) -> pa.Array:
        found = (present_ngrams(t.as_py()) for t in texts)
        return pa.array([None if f is None else np.packbits(f > 0).tobytes() for f in found], pa.binary())

    # Otherwise a filter on the result would compute it a second time.
    return marks.asNondeterministic()(text)


def _unpacked(marks: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(marks), np.uint8).reshape(len(marks), SLOTS // 8)
    return _normalised(np.unpackbits(rows, axis=1).astype(np.float32))


def fit(marks: list[bytes], languages: list[str], per_language: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Model from the n-gram marks of labelled texts; the first ``per_language`` of each are landmarks.

    With very many languages each has fewer landmarks, but at least one.
    """
    known = tuple(sorted(set(languages)))
    if not marks:
        return LanguageModel((), np.zeros((SLOTS, 0), np.float32), np.zeros((0, 0), np.float32))
    number = {lang: i for i, lang in enumerate(known)}
    labels = np.array([number[lang] for lang in languages])
    per_language = max(1, min(per_language, ALL_LANDMARKS // len(known)))
    chosen = np.concatenate([np.flatnonzero(labels == i)[:per_language] for i in range(len(known))])
    landmarks = _unpacked([marks[i] for i in chosen])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    usable = values > 1e-6 * values[-1]
    whiten = vectors[:, usable] / np.sqrt(values[usable])
    # Each language weighs the same, however many of its texts there are.
    share = 1 / np.bincount(labels)[labels]
    left, right = ridge * np.eye(whiten.shape[1]), np.zeros((whiten.shape[1], len(known)))
    for start in range(0, len(marks), BATCH):
        some = slice(start, start + BATCH)
        features = (_unpacked(marks[some]) @ landmarks.T) @ whiten
        weighted = features * share[some, None]
        left += features.T @ weighted
        right += weighted.T @ np.eye(len(known))[labels[some]]
    return LanguageModel(known, landmarks.T.astype(np.float32).copy(), (whiten @ np.linalg.solve(left, right)).astype(np.float32))


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str | None], np.ndarray]:
    """Language and score (0 to 1) of each text; ``und`` and 0 without any letter.

    A model that learned no language gives null and 0 for texts with letters.
    """
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    for start in range(0, len(texts), BATCH):
        found = [(i, g) for i, t in enumerate(texts[start:start + BATCH], start) if (g := present_ngrams(t)) is not None]
        if not model.languages:
            for i, _ in found:
                names[i] = None
        if not found or not model.languages:
            continue
        each = _normalised(np.stack([g for _, g in found])) @ model.landmarks @ model.weights
        best = each.argmax(axis=1)
        for (i, _), k, score in zip(found, best, each.max(axis=1)):
            names[i], scores[i] = model.languages[k], min(max(float(score), 0.0), 1.0)
    return names, scores


def train(docs: DataFrame, usable: Column, text: str = "text", language: str = "lang",
          per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit on at most ``per_language`` whole texts of each language among ``usable`` rows.

    Executors read the texts; the driver gets 2 KB for each, whatever its length, and one
    row of each doc_id.

    The texts are those whose doc_ids hash lowest, so the choice is repeatable. Every
    language is learned: with very many, each has fewer texts.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where(usable & F.col(language).isNotNull() & F.col(text).isNotNull() & F.col("doc_id").isNotNull())
    group = F.crc32(F.col("doc_id").cast("string")) % CHOOSING_GROUPS
    chosen = labelled.select("doc_id", language, group.alias("group"))
    # Chosen per group first, so that the last step gets a fixed number of rows of a language at most.
    for parts in ([language, "group"], [language]):
        order = Window.partitionBy(*parts).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    # All first texts come before any second one, so the limit takes texts of each language, not languages.
    chosen = chosen.orderBy("place", language).limit(ALL_TRAINING_TEXTS).select("doc_id").distinct()
    ids = [r["doc_id"] for r in chosen.collect()]
    if not ids:
        return fit([], [])
    rows = (labelled.where(F.col("doc_id").isin(ids)).select("doc_id", F.col(language).alias("lang"), ngram_marks(F.col(text)).alias("marks"))
            .where("marks is not null").groupBy("doc_id").agg(F.min(F.struct("lang", "marks")).alias("one")).select("one.*", "doc_id").collect())
    rows.sort(key=lambda r: (r["lang"], r["doc_id"]))
    return fit([bytes(r["marks"]) for r in rows], [r["lang"] for r in rows])


def prediction(model: LanguageModel, text: Column) -> Column:
    """Language and score of a text column, as a struct (lang_pred, score)."""
    shared = SparkSession.active().sparkContext.broadcast(tuple(model))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for start in range(0, len(texts), BATCH):
            some = predict(LanguageModel(*shared.value), texts.slice(start, BATCH).to_pylist())
            names += some[0]
            scores += some[1].tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # Otherwise a filter on the result would compute it a second time.
    return predicted.asNondeterministic()(text)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score to every row from its whole text alone.

    A null text or one without a letter gets ``und`` and 0, any other null and 0 if the
    model learned no language. Repeated rows stay; columns with these names are replaced.
    """
    ship_package(docs.sparkSession)
    result = docs.withColumn("__language", prediction(model, F.col(text)))
    return result.withColumns({"lang_pred": F.col("__language.lang_pred"), "score": F.col("__language.score")}).drop("__language")


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang",
                    languages: list[str] | None = None) -> DataFrame:
    """``docs`` without the rows whose text has no language, or none of ``languages`` if given.

    A text that is null or has no letter has none. Where column ``language`` is null, it gets
    the predicted language; a given label stays, but the text alone decides what is kept.
    A model that learned no language can't tell, so texts with letters stay then.
    """
    ship_package(docs.sparkSession)
    found = docs.withColumn("__predicted", prediction(model, F.col(text))["lang_pred"])
    found = found.where(~F.col("__predicted").eqNullSafe(UNKNOWN))
    if languages is not None:
        found = found.where(F.col("__predicted").isNull() | F.col("__predicted").isin(languages))
    if language in docs.columns:
        found = found.withColumn(language, F.coalesce(language, "__predicted"))
    return found.drop("__predicted")


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents kept from training to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))
