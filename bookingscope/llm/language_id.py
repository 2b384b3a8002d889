"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of each letter after up to
``ORDER - 1`` letters of the same word, with word ends as letters of their own.
Each model is a sorted array of n-gram hashes with log probabilities beside it, one
array per order, and context weights for n-grams never seen.

A text gets the language with the lowest cross-entropy per letter.  The
prediction is accepted only if that value is no higher than for nearly all
texts of the language that were set aside for calibration.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.llm.staging import small_batches

ORDER = 4
DISCOUNT = 0.75

# Training texts per language: the whole texts of this many documents, chosen
# by a hash of their doc_id.  One in CALIBRATION_SHARE of them calibrates.
TRAINING_DOCS = 1500
CALIBRATION_SHARE = 5
ACCEPTED_SHARE = 0.995

# Tasks over which the documents of one language are dealt to pick those to learn from.
LANGUAGE_SHARES = 64

# Letters from which a text's score is as sure as it gets.
SURE_LETTERS = 40

UNDETERMINED = "und"
REMEMBERED_WORDS = 300_000

# Runs of letters (word characters other than digits and underscores).
LETTER_RUNS = re.compile(r"[^\W\d_]+")

HASH_BASE = 0x100000001B3
UNSEEN_LOG = -16.0


def gram_hashes(padded: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each ``n`` consecutive code points."""
    value = np.full(len(padded) - n + 1, n, np.uint64)
    for k in range(n):
        value = (value ^ padded[k : len(padded) - n + 1 + k]) * np.uint64(HASH_BASE)
        value ^= value >> np.uint64(31)
    return value


def word_code_points(word: str) -> np.ndarray:
    """Code points of a word between two spaces."""
    return np.frombuffer(f" {word} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def train_model(words: Counter[str], order: int = ORDER) -> dict[str, np.ndarray]:
    """Kneser-Ney tables from word counts: per order, sorted hashes, log probabilities and context weights.

    The highest order uses counts; lower orders use the number of different
    letters that precede an n-gram.  Every order is interpolated with the one below.
    """
    counts: dict[str, int] = defaultdict(int)
    for word, times in words.items():
        padded = f" {word} "
        for end in range(2, len(padded) + 1):
            counts[padded[max(0, end - order) : end]] += times
    # Shorter n-grams occur in full only at a word's start; elsewhere they count once per distinct longer one.
    levels: list[dict[str, float]] = [defaultdict(float) for _ in range(order + 1)]
    for gram, n in counts.items():
        levels[len(gram)][gram] += n
    for n in range(order, 1, -1):
        for gram in levels[n]:
            levels[n - 1][gram[1:]] += 1
    letters = len(levels[1]) + 1
    below: dict[str, float] = {}
    tables: dict[str, np.ndarray] = {}
    for n in range(1, order + 1):
        totals: dict[str, float] = defaultdict(float)
        kinds: dict[str, int] = defaultdict(int)
        for gram, count in levels[n].items():
            totals[gram[:-1]] += count
            kinds[gram[:-1]] += 1
        weights = {context: DISCOUNT * kinds[context] / total for context, total in totals.items()}
        now = {
            gram: (count - DISCOUNT) / totals[gram[:-1]]
            + weights[gram[:-1]] * (below.get(gram[1:], 0.0) if n > 1 else 1.0 / letters)
            for gram, count in levels[n].items()
        }
        for name, table in ((f"gram{n}", now), (f"context{n}", weights)):
            keys = [np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) for text in table]
            hashes = np.array([gram_hashes(key, len(key))[0] if len(key) else 0 for key in keys], np.uint64)
            sort = np.argsort(hashes)
            tables[name] = hashes[sort]
            tables[name + "_log"] = np.log(np.array(list(table.values())))[sort].astype(np.float32)
        below = now
    return tables


def _look_up(table: dict[str, np.ndarray], name: str, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes a sorted array holds, and their values."""
    keys, values = table[name], table[name + "_log"]
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return keys[at] == hashes, values[at]


def log_probabilities(table: dict[str, np.ndarray], points: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Log probability of each code point after the first, given up to ``order - 1`` before it.

    Words stand between two zero points each, which end every context.
    """
    total = np.zeros(len(points) - 1)
    open_ = np.ones(len(points) - 1, bool)  # still without an n-gram that was seen
    for n in range(order, 0, -1):
        grams = np.zeros(len(points) - 1, np.uint64)
        contexts = np.zeros(len(points) - 1, np.uint64)
        whole = np.zeros(len(points) - 1, bool)
        if len(points) >= n:
            first = max(0, n - 2)
            own = gram_hashes(points, n)
            grams[first:] = own[len(own) - len(grams[first:]) :]
            if n > 1:
                before = gram_hashes(points, n - 1)
                contexts[first:] = before[: len(contexts[first:])]
            marks = np.cumsum(points == 0)
            ends = np.arange(first + 1, len(points))
            begins = ends - n + 1
            whole[first:] = (marks[ends] == marks[begins]) & (points[begins] != 0)
        found, values = _look_up(table, f"gram{n}", grams)
        hit = open_ & whole & found
        total[hit] += values[hit]
        open_ &= ~hit
        seen, weights = _look_up(table, f"context{n}", contexts)
        back = open_ & whole & seen
        total[back] += weights[back]
    total[open_] += UNSEEN_LOG
    return total


def score_words(tables: list[dict[str, np.ndarray]], words: list[str]) -> np.ndarray:
    """Summed log probability of each word (rows) in each language (columns)."""
    points = np.frombuffer(("\0" + "\0".join(f" {word} " for word in words) + "\0").encode("utf-32-le", "surrogatepass"), "<u4")
    points = points.astype(np.uint64)
    inside = (points[1:] != 0) & (points[:-1] != 0)
    starts = np.flatnonzero(points[:-1] == 0)
    return np.stack([np.add.reduceat(np.where(inside, log_probabilities(t, points), 0.0), starts) for t in tables], axis=1)


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters; empty if the text has no letter at all."""
    words = LETTER_RUNS.findall((text or "").lower())
    if words and not words[0].isalpha() and not any(char.isalpha() for word in words for char in word):
        return []
    return words


def cross_entropies(tables: list[dict[str, np.ndarray]], counts: Counter[str]) -> np.ndarray:
    """Cross-entropy per letter of a bag of words, for each language."""
    words = list(counts)
    times = np.array([counts[word] for word in words])
    letters = (times * np.array([len(word) + 1 for word in words])).sum()
    return -(times[:, None] * score_words(tables, words)).sum(axis=0) / letters


def train_languages(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> list[dict]:
    """One model per value of ``lang``: tables, and the highest cross-entropy accepted.

    Learns from whole texts of at most ``training_docs`` documents per
    language, picked by a hash of ``doc_id``.  Each language is trained in a
    task of its own.  Rows without a language or a letter teach nothing.
    """

    def train(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        texts = [Counter(letter_words(text)) for text in rows.sort_values("doc_id")["text"]]
        texts = [words for words in texts if words]
        if not texts:
            return pd.DataFrame({"lang": [], "model": []})
        aside = texts[::CALIBRATION_SHARE] if len(texts) > CALIBRATION_SHARE else texts
        learned = [t for n, t in enumerate(texts) if n % CALIBRATION_SHARE] or texts
        words: Counter[str] = Counter()
        for text in learned:
            words.update(text)
        tables = train_model(words)
        limit = float(np.quantile([cross_entropies([tables], text)[0] for text in aside], ACCEPTED_SHARE))
        return pd.DataFrame({"lang": [key[0]], "model": [pickle.dumps({"tables": tables, "limit": limit})]})

    known = docs.where("lang is not null and text is not null")
    # The first documents of each share of a language include the first of all, so no task sorts a whole language.
    chosen = known.select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(LANGUAGE_SHARES)).alias("share"))
    for keys in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= training_docs)
    # At most training_docs ids per language.
    sample = known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select("doc_id", "lang", "text")
    models = sample.groupBy("lang").applyInPandas(train, "lang string, model binary").collect()
    return [{"lang": row.lang, **pickle.loads(row.model)} for row in sorted(models, key=lambda row: row.lang)]


def identify_languages(docs: DataFrame, models: list[dict]) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` and ``accepted``.

    The text is the only thing a prediction rests on.  ``score`` is the
    posterior probability of the language with equal priors.  ``accepted`` is
    false where even the best language fits worse than calibration texts do.
    Null texts and texts without a letter are ``und`` with score 0; so is
    every text if there are no models.
    """
    names = [model["lang"] for model in models]
    tables = [model["tables"] for model in models]
    limits = np.array([model["limit"] for model in models])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        scores = np.zeros((0, len(names)))
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [letter_words(text) if names else [] for text in batch.column(1).to_pylist()]
            if len(known) > REMEMBERED_WORDS:
                known, scores = {}, scores[:0]
            new = list(set().union(*texts).difference(known)) if texts else []
            if new:
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                scores = np.concatenate([scores, score_words(tables, new)])
            rows = []
            for words in texts:
                if not words:
                    rows.append((UNDETERMINED, 0.0, False))
                    continue
                letters = sum(map(len, words)) + len(words)
                entropy = -scores[[known[word] for word in words]].sum(axis=0) / letters
                best = int(entropy.argmin())
                odds = np.exp((entropy[best] - entropy) * min(letters, SURE_LETTERS))
                slack = 2.0 / np.sqrt(letters)  # short texts vary more
                rows.append((names[best], float(1 / odds.sum()), bool(entropy[best] <= limits[best] + slack)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.float64(), pa.bool_()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "accepted"])

    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out(doc_id: Column | str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % folds == 0


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Learn from all folds but one, then predict every document; ``held_out`` marks the fold left out."""
    models = train_languages(docs.where(~held_out()))
    found = identify_languages(docs, models)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
