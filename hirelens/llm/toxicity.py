"""Toxicity scores from a learned lexicon with tolerance for misspelling.

Labelled documents show which words and word stems mark toxic texts.  They form a
trie.  A Levenshtein automaton run over the trie finds the entries within one
edit of each distinct word, so misspelled terms count too, with a weight learned
for each entry.  The words around a hit tell whether it stands in a quotation,
where it counts less.  A logistic model turns a document's hits into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.columns import from_text
from hirelens.llm.stored import stored
from hirelens.llm.words import NOT_LETTER, chunks, distinct, hash_words, text_bytes

FIT_DOCUMENTS = 12_000
STEM_LETTERS = range(3, 11)
WORD_LETTERS = range(3, 25)
WHOLE = "$"
MIN_WEIGHT = 2.0
QUOTED = 0.3
QUOTE_WINDOW = 80
KNOWN_WORDS = 1_000_000
REJECT = 0.7

# Signs that stand for letters in disguised words are part of a word.
NOT_WORD = NOT_LETTER.copy()
NOT_WORD[[ord(c) for c in "0123456789@$!*"]] = False
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")
_OPEN, _CLOSE = re.compile("[\"“„«][^\"”“»]*$"), \
    re.compile("^[^\"“„«]*[\"”“»]")


def plain(word: str) -> str:
    """The word in lower case without signs at its ends."""
    return _EDGE.sub("", word.lower())


def terms(word: str) -> list[str]:
    """Possible lexicon entries of a word: its stems, and the whole word with an end mark."""
    found = [word[:n] for n in STEM_LETTERS if n <= len(word)]
    return found + [word + WHOLE] if len(word) in WORD_LETTERS else found


def log_odds(toxic: float, clean: float, all_toxic: int, all_clean: int) -> float:
    return math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))


def trie_of(entries: Iterable[str]) -> dict:
    """A trie of dicts; key ``None`` of a node holds its term."""
    trie: dict = {}
    for term in entries:
        node = trie
        for letter in term:
            node = node.setdefault(letter, {})
        node[None] = term
    return trie


@dataclass
class Lexicon:
    """Weighted terms, and what a misspelling of each tells once that is learned."""

    exact: dict[str, float]
    fuzzy: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self.trie = trie_of(self.exact)
        self.loose = trie_of(t for t, w in self.fuzzy.items() if w > 0) if self.fuzzy else self.trie

    def held(self, word: str) -> str | None:
        """The heaviest term that ``word`` begins with or equals."""
        node, found = self.trie, []
        for letter in word + WHOLE:
            node = node.get(letter)
            if node is None:
                break
            if None in node:
                found.append(node[None])
        return max(found, key=lambda t: (self.exact[t], t), default=None)

    def misspelled(self, word: str) -> set[str]:
        """Terms that ``word`` begins with or equals after one edit at any place.

        Runs the automaton's states (trie node, letters read, edits left) over
        the trie.  A whole-word term must use up the word.
        """
        word += WHOLE
        found, states = set(), [(self.loose, 0, 1)]
        while states:
            node, at, left = states.pop()
            if not left and None in node:
                found.add(node[None])
            letter = word[at] if at < len(word) else None
            if letter is not None and letter in node:
                states.append((node[letter], at + 1, left))
            if left:
                inside = letter is not None and letter != WHOLE
                for other, child in node.items():
                    if other is None or other == WHOLE:
                        continue
                    states.append((child, at, 0))
                    if inside and other != letter:
                        states.append((child, at + 1, 0))
                if inside:
                    states.append((node, at + 1, 0))
        return found

    def near(self, word: str) -> tuple[str, int] | None:
        """The heaviest term in ``word`` and its edits: 0, or 1 if no term is spelled right."""
        term = self.held(word)
        if term is not None:
            return term, 0
        found = self.misspelled(word)
        return (max(found, key=lambda t: (self.fuzzy.get(t, self.exact[t]), t)), 1) if found else None

    def weight(self, hit: tuple[str, int] | None) -> float:
        if hit is None:
            return 0.0
        return self.exact[hit[0]] if hit[1] == 0 else self.fuzzy.get(hit[0], 0.0)


class Finder:
    """Finds lexicon hits in texts, looking each distinct word up once."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.hits = lexicon, {}
        self.known = np.empty(0, dtype=np.uint64)

    def find(self, raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, tuple[str, int]]]:
        """(row, start byte, end byte, hit) of every word near a term."""
        for a, b in chunks(offsets):
            words = hash_words(raw, offsets[a:b + 1], NOT_WORD)
            hashes, at = np.unique(words.hash, return_index=True)
            place = np.searchsorted(self.known, hashes)
            new = np.ones(len(hashes), dtype=bool)
            inside = place < len(self.known)
            new[inside] = self.known[place[inside]] != hashes[inside]
            text = raw[offsets[a]:offsets[b]]
            if new.any():
                if len(self.known) + int(new.sum()) > KNOWN_WORDS:
                    self.known, self.hits, new = np.empty(0, np.uint64), {}, np.ones(len(hashes), bool)
                whole = text.tobytes()
                for value, i in zip(hashes[new].tolist(), at[new].tolist()):
                    word = plain(whole[words.start[i]:words.end[i]].decode("utf-8", "replace"))
                    hit = self.lexicon.near(word) if word else None
                    if hit:
                        self.hits[value] = hit
                self.known = np.sort(np.concatenate([self.known, hashes[new]]))
            marked = np.fromiter(self.hits, np.uint64, len(self.hits))
            for i in np.flatnonzero(np.isin(words.hash, marked)).tolist():
                yield (a + int(words.row[i]), int(offsets[a] + words.start[i]),
                       int(offsets[a] + words.end[i]), self.hits[int(words.hash[i])])


def quoted(raw: np.ndarray, low: int, start: int, end: int, high: int) -> bool:
    """Whether a word stands between an opening and a closing quotation mark close by."""
    word = raw[start:end].tobytes().decode("utf-8", "ignore")
    inner = _EDGE.sub("", word)
    first = word.find(inner)
    before = raw[max(low, start - QUOTE_WINDOW):start].tobytes().decode("utf-8", "ignore") + word[:first]
    after = word[first + len(inner):] + raw[end:min(high, end + QUOTE_WINDOW)].tobytes().decode("utf-8", "ignore")
    return bool(_OPEN.search(before) and _CLOSE.search(after))


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def features(self, raw: np.ndarray, offsets: np.ndarray, finder: Finder) -> np.ndarray:
        """Per row: strongest hit, the four strongest terms' sum, log number of hits, 1."""
        hits: dict[int, Counter] = defaultdict(Counter)
        numbers = np.zeros(len(offsets) - 1)
        for row, start, end, hit in finder.find(raw, offsets):
            weight = self.lexicon.weight(hit)
            if weight <= 0:
                continue
            share = QUOTED if quoted(raw, offsets[row], start, end, offsets[row + 1]) else 1.0
            hits[row][hit] = max(hits[row][hit], weight * share)
            numbers[row] += share
        out = np.zeros((len(offsets) - 1, 4))
        out[:, 3] = 1
        for row, found in hits.items():
            top = sorted(found.values(), reverse=True)[:4]
            out[row, :3] = top[0], sum(top), math.log1p(numbers[row])
        return out

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression weights by Newton steps; the last column is the constant."""
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty),
                               x.T @ (p - y) + penalty * w)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold each term, over this task's documents."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        raw, offsets = text_bytes(batch["text"])
        labels = batch["toxic"].to_pylist()
        for a, b in chunks(offsets):
            words = hash_words(raw, offsets[a:b + 1], NOT_WORD)
            if not len(words.hash):
                continue
            index, strings = distinct(words, raw[:offsets[b]], offsets[a])
            parts = [terms(plain(w)) for w in strings]
            for row in range(b - a):
                held = set(index[words.first[row]:words.first[row + 1]].tolist())
                counts[labels[a + row]].update({t for i in held for t in parts[i]})
    every = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(every, pa.string()), pa.array([counts[1][t] for t in every], pa.int64()),
         pa.array([counts[0][t] for t in every], pa.int64())], names=["term", "toxic", "clean"])


def choose_terms(counts: dict[str, tuple[int, int]], all_toxic: int, all_clean: int) -> dict[str, float]:
    """The longest stems and words that keep their shorter stem's toxic documents."""
    weight = {t: log_odds(a, b, all_toxic, all_clean) for t, (a, b) in counts.items()}
    longest: Counter = Counter()
    for term, (toxic, _) in counts.items():
        shorter = term[:-1]
        longest[shorter] = max(longest[shorter], toxic)
    chosen: dict[str, float] = {}
    for term in sorted(counts, key=len):
        if weight[term] < MIN_WEIGHT or longest[term] >= 0.9 * counts[term][0]:
            continue
        if not any(weight[term] < chosen.get(term[:n], -math.inf) + 1 for n in STEM_LETTERS if n < len(term)):
            chosen[term] = weight[term]
    return chosen


def fit(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel | None:
    """A model learned from documents (doc_id, text) with labels (doc_id, toxic 0 or 1).

    About ``fit_documents`` labelled documents of either kind are used at most:
    half to learn the lexicon, half to weigh it.  Null labels are ignored; an id
    labelled twice is toxic if one label says so.  Returns None without toxic or
    without clean documents.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, fit_documents / sizes[1]).otherwise(fit_documents / sizes[0])
    picked = known.where(chance < share).withColumn(
        "half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int"))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                    .select("text", "toxic", "half"), "toxicity-sample")
    learn, weigh = sample.where("half = 0"), sample.where("half = 1")
    sizes = {r["toxic"]: r["count"] for r in learn.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = (learn.mapInArrow(_count_terms, "term string, toxic long, clean long")
               .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    odds = (F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1)))
    least = max(2, round(0.002 * toxic))
    rows = (counted.where((F.col("toxic") >= least) & (odds >= MIN_WEIGHT))
            .collect())  # so many toxic documents hold each that only some hundred times a text's terms can pass
    chosen = choose_terms({r["term"]: (r["toxic"], r["clean"]) for r in rows}, toxic, clean)
    model = ToxicityModel(Lexicon(chosen), np.zeros(4))
    model.lexicon = Lexicon(chosen, _fuzzy_weights(learn, model.lexicon, toxic, clean))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(model.lexicon)
        for batch in batches:
            features = model.features(*text_bytes(batch["text"]), finder)
            yield pa.RecordBatch.from_arrays(
                [pa.array(features.tolist(), pa.list_(pa.float64())), batch["toxic"]],
                names=["features", "toxic"])

    rows = weigh.mapInArrow(measure, "features array<double>, toxic int").collect()
    if rows:
        model.weights = fit_logistic(np.array([r["features"] for r in rows]),
                                     np.array([r["toxic"] for r in rows], dtype=float))
    return model


def _fuzzy_weights(docs: DataFrame, lexicon: Lexicon, toxic: int, clean: int) -> dict[str, float]:
    """For each term, what a word one edit away tells.  Words that clean documents use
    lower it; a term that has none of them nearby keeps most of its own weight."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        near: dict[str, set[str]] = {}
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            labels = batch["toxic"].to_pylist()
            for a, b in chunks(offsets):
                words = hash_words(raw, offsets[a:b + 1], NOT_WORD)
                if not len(words.hash):
                    continue
                index, strings = distinct(words, raw[:offsets[b]], offsets[a])
                strings = [plain(w) for w in strings]
                for word in set(strings) - near.keys():
                    near[word] = lexicon.misspelled(word) if word and lexicon.held(word) is None else set()
                for row in range(b - a):
                    held = set(index[words.first[row]:words.first[row + 1]].tolist())
                    counts.update((t, labels[a + row]) for t in set().union(*(near[strings[i]] for i in held)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.int32()),
             pa.array(list(counts.values()), pa.int64())], names=["term", "toxic", "n"])

    seen: dict[str, list[int]] = {term: [0, 0] for term in lexicon.exact}
    for r in (docs.mapInArrow(count, "term string, toxic int, n long")
              .groupBy("term", "toxic").agg(F.sum("n").alias("n")).collect()):
        seen[r["term"]][r["toxic"]] += r["n"]
    weights = {}
    for term, (in_clean, in_toxic) in seen.items():
        found = log_odds(in_toxic, in_clean, toxic, clean)
        if in_clean == 0:
            weights[term] = max(found, 0.7 * lexicon.exact[term])
        else:
            weights[term] = found if found >= MIN_WEIGHT else 0.0
    return weights


def score(docs: DataFrame, model: ToxicityModel | None, keep: list[str],
          column: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``column``, the probability that a text is toxic.

    Null and empty texts have no hits and get the score of any text without
    hits.  Without a model every score is 0.
    """
    finders: list[Finder] = []

    def compute(texts: pa.Array) -> list[pa.Array]:
        if model is None:
            return [pa.array(np.zeros(len(texts)))]
        if not finders:
            finders.append(Finder(model.lexicon))
        return [pa.array(model.scores(model.features(*text_bytes(texts), finders[0])))]

    return from_text(docs, keep, f"{column} double", compute)
