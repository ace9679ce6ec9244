"""Language identification with string kernels.

Two texts are alike if they contain the same runs of one to three characters:
the kernel counts the shared ones, whatever their frequency, over the geometric
mean of both texts' own. A few hundred training texts serve as landmarks
(Nyström's approximation), so a text is described by its kernel values with
them, and kernel ridge regression tells each language from the rest. Folded into
one matrix, scoring a batch is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cartcycle.llm.frames import slices

UNDETERMINED = "und"
#: Characters are folded to 64 classes, and runs of three to 8,192 buckets.
CLASSES, TRIPLES = 64, 1 << 13
WIDTH = CLASSES + CLASSES**2 + TRIPLES


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # presence of each run in each landmark, over the root of their number
    weights: np.ndarray  # of each landmark's kernel value for each language
    bias: np.ndarray


@cache
def _classes() -> np.ndarray:
    """0 for what is no letter, 1 to 26 for a to z, 27 to 63 for other letters."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    found = np.where(letters, 27 + np.arange(0x110000) % 37, 0).astype(np.uint32)
    found[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return found


def presence(text: str | None) -> np.ndarray | None:
    """Which runs of one to three characters the whole text has; None without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    c = _classes()[codes]
    if not c.any():
        return None
    c = np.concatenate([[0], c, [0]]).astype(np.uint32)
    pairs = c[:-1] * CLASSES + c[1:]
    triples = (pairs[:-1] * CLASSES + c[2:]) * np.uint32(2654435761) >> np.uint32(32 - 13)
    found = np.zeros(WIDTH, dtype=bool)
    found[c] = True
    found[CLASSES + pairs] = True
    found[CLASSES + CLASSES**2 + triples] = True
    return found


def _scaled(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    return rows / np.sqrt(rows.sum(axis=1, keepdims=True))


def fit(rows: np.ndarray, languages: list[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Fit on presence rows and their languages; evenly spaced rows become the landmarks."""
    names = sorted(set(languages))
    x = _scaled(rows)
    z = x[np.unique(np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int))]
    values, vectors = np.linalg.eigh((z @ z.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = (x @ z.T) @ whiten
    target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    centre, mean = features.mean(axis=0), target.mean(axis=0)
    centred = features - centre
    beta = np.linalg.solve(centred.T @ centred + ridge * np.eye(centred.shape[1]), centred.T @ (target - mean))
    return LanguageModel(names, z, (whiten @ beta).astype(np.float32), (mean - centre @ beta).astype(np.float32))


def _scores(rows: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The place of the likeliest language of each presence row, and its score."""
    out = _scaled(rows) @ model.landmarks.T @ model.weights + model.bias
    return out.argmax(axis=1), np.clip((1 + out.max(axis=1).astype(float)) / 2, 0, 1)


def least_scores(rows: np.ndarray, languages: list[str], share: float, parts: int = 4) -> dict[str, float]:
    """For each language, the score that all but ``share`` of its texts reach when the model has not seen them.

    Each part of the rows is scored by a model of the others. A language that is never recognised has no limit.
    """
    names, part = np.array(languages), np.arange(len(languages)) % parts
    reached: dict[str, list[float]] = {}
    for k in range(parts):
        own, others = part == k, part != k
        if own.any() and others.any():
            model = fit(rows[others], names[others].tolist())
            for at, score, name in zip(*_scores(rows[own], model), names[own]):
                if model.languages[at] == name:
                    reached.setdefault(str(name), []).append(score)
    return {name: float(np.quantile(scores, share)) for name, scores in reached.items()}


def training_rows(docs: DataFrame, usable: Column, per_language: int = 500, most_texts: int = 100_000) -> tuple[np.ndarray, list[str]]:
    """Presence rows of about ``per_language`` texts of each language, chosen by a hash of their doc_id.

    Fewer of each are taken where there are so many languages that these would exceed ``most_texts``.
    Only rows where ``usable`` holds and ``lang`` is known are read. Equal texts count once.
    """
    known = docs.where(usable & F.col("lang").isNotNull())
    counts = known.groupBy("lang").count().collect()  # one short row a language
    if not counts:
        return np.zeros((0, WIDTH), dtype=bool), []
    per_language = min(per_language, max(1, most_texts // len(counts)))
    share = F.create_map(*[F.lit(v) for lang, n in counts for v in (lang, min(1.0, per_language / n))])[F.col("lang")]
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("train")), 11) / float(1 << 53)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [(lang, np.packbits(p).tobytes()) for text, lang in zip(*(c.to_pylist() for c in batch.columns)) if (p := presence(text)) is not None]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["lang", "present"])

    chosen = known.where(chance < share).select("text", "lang").mapInArrow(rows, "lang string, present binary")
    chosen = sorted({(bytes(r.present), r.lang) for r in chosen.collect()})
    bits = np.array([np.frombuffer(p, dtype=np.uint8) for p, _ in chosen]).reshape(len(chosen), -1)
    return np.unpackbits(bits, axis=1, count=WIDTH).astype(bool), [lang for _, lang in chosen]


def predict(texts: list[str | None], model: LanguageModel | None, batch: int = 256) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its score, half of one plus the regression's value."""
    best, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    for first in range(0, len(texts) if model else 0, batch):
        rows = [(k, p) for k, t in enumerate(texts[first : first + batch], first) if (p := presence(t)) is not None]
        if rows:
            for (k, _), at, value in zip(rows, *_scores(np.array([p for _, p in rows]), model)):
                best[k], score[k] = model.languages[at], value
    return best, score


def identify_languages(docs: DataFrame, usable: Column, per_language: int = 500, unusual: float | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the rows of ``docs`` (doc_id, text, lang and any more).

    The model learns from rows where ``usable`` holds, see ``training_rows``, and
    predicts from the text alone. A text that is null or has no letter gets
    ``und`` and 0, as does every text if there is nothing to learn from. With
    ``unusual``, so does a text in none of the languages learnt, but it keeps its
    score: one that only this share of the labelled texts fall below.
    Columns of these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    rows, languages = training_rows(docs, usable, per_language)
    model = docs.sparkSession.sparkContext.broadcast(fit(rows, languages) if languages else None)
    least = least_scores(rows, languages, unusual) if languages and unusual is not None else {}
    at = docs.columns.index("text")

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            best, score = predict(batch.column(at).to_pylist(), model.value)
            best = [UNDETERMINED if value < least.get(lang, 0) else lang for lang, value in zip(best, score)]
            names = [*batch.schema.names, "lang_pred", "score"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(score)], names=names)

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(label, schema)
