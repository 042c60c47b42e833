"""Document quality by co-training on two views.

One classifier sees the text's make-up (repetition, signs, case, word lengths),
the other the page's metadata (source, language, recorded length).  Over several
rounds each labels all documents it is sure of for the other, which learns from
them beside the given labels.  Both are then calibrated on labelled documents kept
aside, and a logistic model of the two calibrated views scores every document.

No document leaves its task to be learned from: tasks add up what their documents
contribute to a step of the regression, and only these sums are collected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.stored import stored
from hirelens.llm.toxicity import fit_logistic
from hirelens.llm.words import chunks, hash_words, text_bytes

FIT_DOCUMENTS = 12_000
ROUNDS = 4
STEPS = 3
RIDGE = 0.1
SURE = 0.95
SOURCE_CELLS = 64
META_COLUMNS = ("source", "lang", "n_chars")

_CLASSES = np.zeros((256, 5), dtype=np.float32)
_CLASSES[65:91, 0] = 1                                                   # upper case
_CLASSES[48:58, 1] = 1                                                   # digits
_CLASSES[[ord(c) for c in "#%&$*@|<>{}[]\\^~_=+/"], 2] = 1               # unusual signs
_CLASSES[[ord(c) for c in ".,;:!?'\"()-"], 3] = 1                        # punctuation
_CLASSES[10, 4] = 1                                                      # line ends


def content_view(texts: pa.Array) -> np.ndarray:
    """Features of whole texts; null and empty texts have zeros and a constant."""
    raw, offsets = text_bytes(texts)
    out = np.zeros((len(texts), 13))
    for a, b in chunks(offsets):
        part, cuts = raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        sizes = np.maximum(np.diff(cuts), 1)
        for j in range(_CLASSES.shape[1]):
            total = np.concatenate([[0], np.cumsum(_CLASSES[part, j] > 0)])
            out[a:b, j] = np.sqrt((total[cuts[1:]] - total[cuts[:-1]]) / sizes)
        words = hash_words(part, cuts)
        number = np.diff(words.first)
        counted = np.maximum(number, 1)
        lengths = (words.end - words.start).astype(float)
        out[a:b, 5] = np.log1p(number)
        out[a:b, 6] = np.bincount(words.row, lengths, minlength=b - a) / counted
        out[a:b, 7] = np.sqrt(np.bincount(words.row, lengths ** 2, minlength=b - a) / counted)
        order = np.lexsort((words.hash, words.row))
        row, value = words.row[order], words.hash[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
        out[a:b, 8] = np.bincount(row[new], minlength=b - a) / counted
        runs = np.diff(np.append(np.flatnonzero(new), len(row)))
        most = np.zeros(b - a)
        np.maximum.at(most, row[new], runs)
        out[a:b, 9] = most / counted
        same = np.zeros(len(words.hash), dtype=bool)
        same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
        out[a:b, 10] = np.bincount(words.row, same, minlength=b - a) / counted
        out[a:b, 11] = out[a:b, 8] * out[a:b, 5]
    out[:, 12] = 1
    return out


def metadata_facts(batch: pa.RecordBatch) -> np.ndarray:
    """The cells of the source and language, and the logarithm of the recorded length."""
    cells = [[zlib.crc32((v or "").encode()) % SOURCE_CELLS for v in batch[name].to_pylist()]
             for name in ("source", "lang")]
    length = np.log1p(np.maximum(np.array([v or 0 for v in batch["n_chars"].to_pylist()], dtype=float), 0))
    return np.column_stack([*np.array(cells, dtype=float).reshape(2, -1), length / 10])


def metadata_view(facts: np.ndarray) -> np.ndarray:
    """Features of :func:`metadata_facts`: one for each cell, the length, its square and a constant."""
    out = np.zeros((len(facts), 2 * SOURCE_CELLS + 3))
    for i in (0, 1):
        out[np.arange(len(facts)), i * SOURCE_CELLS + facts[:, i].astype(np.int64)] = 1
    out[:, -3], out[:, -2], out[:, -1] = facts[:, 2], facts[:, 2] ** 2, 1
    return out


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


@dataclass
class QualityModel:
    """Weights of the two views, and of the model that combines them."""

    views: list[np.ndarray]
    combined: np.ndarray

    def scores(self, views: list[np.ndarray]) -> list[np.ndarray]:
        each = [probability(x, w) for x, w in zip(views, self.views)]
        both = np.column_stack([*map(logit, each), np.ones(len(each[0]))])
        return [*each, probability(both, self.combined)]


def measured(docs: DataFrame) -> DataFrame:
    """A stored table of doc_id and both views' facts, a few dozen bytes for each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = np.hstack([content_view(batch["text"]), metadata_facts(batch)]).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([row.tobytes() for row in facts], pa.binary())], names=["doc_id", "facts"])

    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *META_COLUMNS)
                  .mapInArrow(run, "doc_id long, facts binary"), "quality-facts")


def both_views(facts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Both views' features from the ``facts`` of :func:`measured`."""
    rows = np.frombuffer(b"".join(facts.to_pylist()), np.float32).reshape(len(facts), -1).astype(float)
    return [rows[:, :-3], metadata_view(rows[:, -3:])]


def step_sums(x: np.ndarray, label: int, weights: np.ndarray) -> np.ndarray:
    """What documents of one label add to a Newton step: their number, gradient and curvature."""
    p = probability(x, weights)
    return np.concatenate([[len(x)], x.T @ (p - label), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])


def pseudo_label_sums(facts: DataFrame, teachers: list[np.ndarray],
                      weights: list[np.ndarray]) -> list[list[np.ndarray]]:
    """:func:`step_sums` by view and label over all documents whose label the other view is sure of."""
    ends = np.cumsum([1 + len(w) + len(w) ** 2 for w in weights for _ in (0, 1)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ends[-1])
        for batch in batches:
            views = both_views(batch["facts"])
            parts = []
            for i, x in enumerate(views):
                good = probability(views[1 - i], teachers[1 - i])
                parts += [step_sums(x[good <= 1 - SURE], 0, weights[i]), step_sums(x[good >= SURE], 1, weights[i])]
            total += np.concatenate(parts)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "value"])

    rows = (facts.select("facts").mapInArrow(add_up, "at long, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).toArrow())  # at most one row for each sum
    total = np.zeros(ends[-1])
    total[rows["at"].to_numpy()] = rows["value"].to_numpy()
    parts = np.split(total, ends[:-1])
    return [parts[:2], parts[2:]]


def co_train(facts: DataFrame, views: list[np.ndarray], labels: np.ndarray, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Weights of both views, from labelled documents and all that ``facts`` holds.

    In each round a view learns from every document that the other is sure of.
    Together such documents of one label weigh no more than those given with it.
    """
    weights = [fit_logistic(x, labels.astype(float), RIDGE) for x in views]
    given = [int((labels == label).sum()) for label in (0, 1)]
    for _ in range(rounds):
        teachers = [w.copy() for w in weights]
        for _ in range(STEPS):
            told = pseudo_label_sums(facts, teachers, weights)
            for i, x in enumerate(views):
                w = weights[i]
                penalty = np.append(np.full(len(w) - 1, RIDGE), 1e-3)
                total = np.zeros(1 + len(w) + len(w) ** 2)
                for label in (0, 1):
                    total += step_sums(x[labels == label], label, w)
                    total += told[i][label] * min(1.0, given[label] / max(told[i][label][0], 1))
                gradient, curvature = total[1:len(w) + 1], total[len(w) + 1:].reshape(len(w), -1)
                weights[i] = w - np.linalg.solve(curvature + np.diag(penalty), gradient + penalty * w)
    return weights


def fit(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS,
        rounds: int = ROUNDS) -> QualityModel | None:
    """A model from documents and labels (doc_id, quality 0 or 1), or None without both labels.

    At most about ``fit_documents`` labelled documents are used; a quarter of them
    calibrates the views.  All documents take part in the exchange of pseudo-labels,
    repeated rows as often as they occur.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = fit_documents / max(known.count(), 1)
    facts = measured(docs)
    rows = facts.join(F.broadcast(known.where(chance < share)), "doc_id").orderBy("doc_id", "facts").toArrow()
    y = rows["quality"].to_numpy()
    aside = np.arange(len(y)) % 4 == 0
    if len(set(y[~aside].tolist())) < 2:
        return None
    views = both_views(rows["facts"])
    weights = co_train(facts, [x[~aside] for x in views], y[~aside], rounds)
    each = [logit(probability(x[aside], w)) for x, w in zip(views, weights)]
    combined = fit_logistic(np.column_stack([*each, np.ones(int(aside.sum()))]), y[aside].astype(float))
    return QualityModel(weights, combined)


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id with content_score, metadata_score and score, the probability of good quality.

    Nulls count as empty text, empty names and length 0.  Without a model all
    scores are 0.5.
    """
    names = ["doc_id", "content_score", "metadata_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = [np.full(batch.num_rows, 0.5)] * 3
            made = half if model is None else model.scores(
                [content_view(batch["text"]), metadata_view(metadata_facts(batch))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, made)], names=names)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *META_COLUMNS)
    return source.mapInArrow(run, "doc_id long, content_score double, metadata_score double, score double")
