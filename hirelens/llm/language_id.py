"""Language identification with interpolated Kneser-Ney character models.

One model per language is counted from labelled documents.  All models share one
sorted array of n-gram hashes per order, beside a matrix of log probabilities
with a column per language.  A document gets the language of lowest
cross-entropy per character over its whole text.  A temperature and a limit on
the cross-entropy, both set on documents kept out of the counts, turn it into a
confidence and a rejection mark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.columns import from_text
from hirelens.llm.stored import stored
from hirelens.llm.words import CHUNK_BYTES, NOT_LETTER, chunks, distinct, hash_words, mix, text_bytes

ORDER = 4
FIT_DOCUMENTS = 20_000
DISCOUNT = 0.75
UNKNOWN = "und"

_BEGIN, _END = "\x02", "\x03"
_IS_LETTER: list[np.ndarray] = []


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters."""
    if not _IS_LETTER:
        _IS_LETTER.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _IS_LETTER[0][codes]


def gram_hash(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` code points that end at each position (from position n-1)."""
    m = max(len(codes) - n + 1, 0)
    total = np.full(m, n, dtype=np.uint64)
    for i in range(n):
        total = mix(total + codes[i:i + m].astype(np.uint64))
    return total


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of lower-cased words, each between begin marks and an end mark,
    and the position of each word's first letter."""
    lowered = [w.lower() for w in words]
    text = "".join(_BEGIN * (ORDER - 1) + w + _END for w in lowered)
    sizes = np.fromiter((len(w) for w in lowered), np.int64, len(lowered)) + ORDER
    return (np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32),
            np.cumsum(sizes) - sizes + ORDER - 1)


@dataclass
class LanguageModels:
    """Per order n: sorted hashes of seen n-grams with log probabilities, and sorted
    hashes of seen contexts with log back-off weights; one column per language."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float
    temperature: float = 1.0
    limit: float = np.inf

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per word: log probability by language, letters and end marks scored, any letter."""
        codes, first = letter_codes(words)
        scored = np.flatnonzero(codes != ord(_BEGIN))
        total = np.zeros((len(scored), len(self.languages)), dtype=np.float32)
        open_at = np.arange(len(scored))
        for n in range(ORDER, 0, -1):
            at = scored[open_at]
            hashes, values = self.grams[n - 1]
            key = gram_hash(codes, n)[at - n + 1]
            place = np.minimum(np.searchsorted(hashes, key), len(hashes) - 1)
            seen = hashes[place] == key
            total[open_at[seen]] += values[place[seen]]
            open_at = open_at[~seen]
            if n > 1 and len(open_at):
                hashes, values = self.contexts[n - 1]
                key = gram_hash(codes, n - 1)[scored[open_at] - n + 1]
                place = np.minimum(np.searchsorted(hashes, key), len(hashes) - 1)
                seen = hashes[place] == key
                total[open_at[seen]] += values[place[seen]]
        total[open_at] += self.floor
        starts = np.searchsorted(scored, first)
        return (np.add.reduceat(total, starts, axis=0),
                np.diff(np.append(starts, len(scored))),
                np.logical_or.reduceat(is_letter(codes[scored]), starts))

    def entropies(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Cross-entropy per character of each row under each language; rows
        without a letter have NaN."""
        out = np.full((len(offsets) - 1, len(self.languages)), np.nan)
        for a, b in chunks(offsets, 2 * CHUNK_BYTES):
            words = hash_words(raw, offsets[a:b + 1], NOT_LETTER)
            if not len(words.hash):
                continue
            index, strings = distinct(words, raw[:offsets[b]], offsets[a])
            scores, sizes, letters = self.word_scores(strings)
            length = np.bincount(words.row, sizes[index], minlength=b - a)
            known = np.bincount(words.row, letters[index], minlength=b - a) > 0
            for j in range(len(self.languages)):
                loss = np.bincount(words.row, scores[index, j], minlength=b - a)
                out[a:b, j][known] = -loss[known] / length[known]
        return out

    def posterior(self, entropies: np.ndarray) -> np.ndarray:
        x = -self.temperature * (entropies - entropies.min(axis=1, keepdims=True))
        x = np.exp(x)
        return x / x.sum(axis=1, keepdims=True)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the longest n-grams by language over this task's documents."""
    counts: dict[tuple[str, str], int] = defaultdict(int)
    for batch in batches:
        raw, offsets = text_bytes(batch["text"])
        langs = np.array(batch["lang"].to_pylist(), dtype=object)
        for lang in set(langs.tolist()):
            for a, b in chunks(offsets):
                words = hash_words(raw, offsets[a:b + 1], NOT_LETTER)
                mine = langs[a:b][words.row] == lang
                if not mine.any():
                    continue
                index, strings = distinct(words, raw[:offsets[b]], offsets[a])
                weight = np.bincount(index[mine], minlength=len(strings))
                for word, n in zip(strings, weight.tolist()):
                    if n:
                        marked = _BEGIN * (ORDER - 1) + word.lower() + _END
                        for i in range(len(marked) - ORDER + 1):
                            counts[lang, marked[i:i + ORDER]] += n
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
         pa.array(list(counts.values()), pa.int64())], names=["lang", "gram", "n"])


def build_models(counts: list[tuple[str, str, int]]) -> LanguageModels:
    """Interpolated Kneser-Ney models from (language, longest n-gram, count) rows."""
    languages = sorted({c[0] for c in counts})
    column = {lang: j for j, lang in enumerate(languages)}
    tables: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(languages)))
                                           for _ in range(ORDER)]
    for lang, gram, n in counts:
        tables[ORDER - 1][gram][column[lang]] += n
    for n in range(ORDER - 1, 0, -1):  # shorter n-grams count the distinct letters before them
        for gram, row in tables[n].items():
            tables[n - 1][gram[1:]] += row > 0
    alphabet = len(tables[0]) + 1
    lower: dict[str, np.ndarray] = {}
    grams, contexts = [], []
    for n in range(1, ORDER + 1):
        total: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
        kinds: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
        for gram, row in tables[n - 1].items():
            total[gram[:-1]] += row
            kinds[gram[:-1]] += row > 0
        back = {c: np.where(total[c] > 0, DISCOUNT * kinds[c] / np.maximum(total[c], 1), 1.0)
                for c in total}
        here = {gram: np.maximum(row - DISCOUNT, 0) / np.maximum(total[gram[:-1]], 1)
                + back[gram[:-1]] * (lower[gram[1:]] if n > 1 else 1 / alphabet)
                for gram, row in tables[n - 1].items()}
        grams.append(_sorted_table(here, n, len(languages)))
        contexts.append(_sorted_table(back, n - 1, len(languages)))
        lower = here
    return LanguageModels(languages, grams, contexts, float(-np.log(alphabet) - 3))


def _sorted_table(values: dict[str, np.ndarray], n: int,
                  width: int) -> tuple[np.ndarray, np.ndarray]:
    if n == 0 or not values:
        return np.zeros(1, np.uint64), np.zeros((1, width), np.float32)
    codes = np.frombuffer("".join(values).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    hashes = gram_hash(codes, n)[::n]
    order = np.argsort(hashes)
    return hashes[order], np.log(np.array(list(values.values()))[order]).astype(np.float32)


def fit(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> LanguageModels | None:
    """Models of the languages that ``docs`` (text, lang) name, or None if they name none.

    At most about ``fit_documents`` documents are counted, spread evenly over the
    languages, with all their n-grams.  A tenth of the documents sets the temperature
    and the limit instead.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, fit_documents / len(sizes) / n)).otherwise(share)
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = stored(labelled.select("text", "lang", (chance / share).alias("part"))
                    .where("part < 1"), "language-sample")
    counted = (sample.where("part >= 0.1").mapInArrow(_count_grams, "lang string, gram string, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rows = counted.collect()
    if not rows:
        return None
    models = build_models([(r["lang"], r["gram"], r["n"]) for r in rows])
    column = {lang: j for j, lang in enumerate(models.languages)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropies = models.entropies(*text_bytes(batch["text"]))
            truth = [column.get(lang, -1) for lang in batch["lang"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(entropies.tolist(), pa.list_(pa.float64())), pa.array(truth, pa.int32())],
                names=["entropies", "truth"])

    held = sample.where("part < 0.1").mapInArrow(measure, "entropies array<double>, truth int")
    rows = [r for r in held.collect() if r["truth"] >= 0 and r["entropies"][0] == r["entropies"][0]]
    if rows:
        entropies = np.array([r["entropies"] for r in rows])
        truth = np.array([r["truth"] for r in rows])

        def loss(temperature: float) -> float:
            models.temperature = temperature
            return -np.log(np.maximum(models.posterior(entropies)[np.arange(len(truth)), truth], 1e-9)).mean()

        models.temperature = min((2.0 ** k for k in range(-2, 8)), key=loss)
        models.limit = float(np.quantile(entropies.min(axis=1), 0.999))
    return models


def identify(docs: DataFrame, models: LanguageModels | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with lang_pred, score and accepted.

    lang_pred is ``und`` with score 0 where the text is null or has no letter.
    accepted is false where even the best model finds the text unlikely.
    """
    def predict(texts: pa.Array) -> list[pa.Array]:
        n = len(texts)
        names, best = np.full(n, UNKNOWN, dtype=object), np.zeros(n)
        accepted = np.zeros(n, dtype=bool)
        if models is not None and n:
            entropies = models.entropies(*text_bytes(texts))
            known = np.flatnonzero(~np.isnan(entropies[:, 0]))
            if len(known):
                names[known] = np.array(models.languages, dtype=object)[entropies[known].argmin(axis=1)]
                best[known] = models.posterior(entropies[known]).max(axis=1)
                accepted[known] = entropies[known].min(axis=1) <= models.limit
        return [pa.array(names.tolist(), pa.string()), pa.array(best), pa.array(accepted)]

    return from_text(docs, keep, "lang_pred string, score double, accepted boolean", predict)
