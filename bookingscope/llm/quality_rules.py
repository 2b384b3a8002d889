"""Quality filter: base rules, then a conditional random field that labels each line.

A linear-chain conditional random field (CRF) marks every line of a text as
content or boilerplate.  Each line has a few features (below), and the labels
of neighbouring lines influence one another.  Viterbi decoding finds the most
likely sequence of labels.  A document stays if enough of its words stand in
content lines.

The field is trained on documents with known quality.  Their lines take the
label of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.llm.staging import small_batches
from bookingscope.llm.words import BYTE_BASE, IS_WORD, WORD_BASE, Powers, sequence_digests, word_digests, word_spans

# A text fails the base rules with fewer words, or with more of them (in percent) in repeated windows.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# Least share of words in content lines for a document to stay.
CONTENT_SHARE = 0.5

# Labelled documents the field is trained on, chosen by a hash of their doc_id.
TRAINING_DOCS = 2000
TRAINING_STEPS = 150
LEARNING_RATE = 0.5
SMOOTHING = 1e-3

# Training cuts the lines of long documents into stretches of at most this many, so its time doesn't
# depend on the longest document.
STRETCH_LINES = 32

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LOWER_OR_OTHER = np.zeros(256, bool)
LOWER_OR_OTHER[97:123] = True
LOWER_OR_OTHER[194:245] = True  # first bytes of letters beyond ASCII
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
MARKS = np.zeros(256, bool)
MARKS[list(b"!?|{}[]=_~^\\/")] = True

FEATURES = ("bias", "symbols", "marks", "capitals", "digits", "repeated", "short", "same_line")

# Weights that tell content from boilerplate where no labels are given, in the order of FEATURES.
UNTRAINED = {"state": [2.0, -2.0, -2.0, -4.0, -6.0, -4.0, -0.2, -0.5], "moves": [[1.0, 0.0], [0.0, 1.0]]}


def line_features(text: bytes, powers: tuple[Powers, Powers]) -> tuple[np.ndarray, np.ndarray, dict[str, int]]:
    """Features (rows: lines with a word) and words per line, and the counts of the base rules."""
    starts, ends = word_spans(text)
    n_words = len(starts)
    counts = {"n_words": n_words, "word_chars": 0, "n_symbols": 0, "n_dup_lines": 0, "n_repeat_words": 0}
    if not n_words:
        return np.zeros((0, len(FEATURES))), np.zeros(0, np.int64), counts
    raw = np.frombuffer(text, np.uint8)

    windows = sequence_digests(word_digests(text, starts, ends, powers[0]), REPEAT_WINDOW, powers[1])
    repeated = np.zeros(n_words, bool)
    if len(windows) > 1:
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        at = np.flatnonzero(times[which] > 1)
        for k in range(REPEAT_WINDOW):
            repeated[at + k] = True

    line_starts = np.concatenate([[0], np.flatnonzero(raw == 10) + 1])
    line_of_word = np.searchsorted(line_starts, starts, "right") - 1
    lines, first_word, words_in = np.unique(line_of_word, return_index=True, return_counts=True)
    seen: set[bytes] = set()
    same = np.zeros(len(lines), bool)
    for n, line in enumerate(lines.tolist()):
        end = int(line_starts[line + 1]) - 1 if line + 1 < len(line_starts) else len(text)
        content = text[int(line_starts[line]) : end]
        same[n] = content in seen
        seen.add(content)

    def per_line(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marked)])
        return (sums[np.append(line_starts[1:], len(text))] - sums[line_starts])[lines]

    characters = (raw & 0xC0) != 0x80
    chars = np.maximum(1, per_line(characters))
    capitals, letters = per_line(UPPER[raw]), per_line(LOWER_OR_OTHER[raw])
    counts["word_chars"] = int((characters & IS_WORD[raw]).sum())
    counts["n_symbols"] = int(SYMBOLS[raw].sum())
    counts["n_dup_lines"] = int(same.sum())
    counts["n_repeat_words"] = int(repeated.sum())
    features = np.stack(
        [
            np.ones(len(lines)),
            10 * per_line(SYMBOLS[raw]) / chars,
            10 * per_line(MARKS[raw]) / chars,
            capitals / np.maximum(1, capitals + letters),
            per_line(DIGIT[raw]) / chars,
            np.add.reduceat(repeated.astype(np.int64), first_word) / words_in,
            words_in < 4,
            same,
        ],
        axis=1,
    )
    # A long line says more about a text than a heading does.
    loudness = np.minimum(np.sqrt(words_in), 16) / 4
    return features * loudness[:, None], words_in, counts


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best label sequence: 1 content, 0 boilerplate.

    ``scores`` holds a row per line and a column per label; ``moves[a][b]`` is
    the score of label ``b`` after ``a``.
    """
    (stay0, to1), (to0, stay1) = moves.tolist()
    best0, best1 = scores[0].tolist()
    back = []
    for now0, now1 in scores[1:].tolist():
        from0, from1 = best0 + stay0 < best1 + to0, best0 + to1 < best1 + stay1
        back.append((from0, from1))
        best0, best1 = (
            (best1 + to0 if from0 else best0 + stay0) + now0,
            (best1 + stay1 if from1 else best0 + to1) + now1,
        )
    labels = np.zeros(len(scores), bool)
    label = best1 >= best0
    labels[-1] = label
    for n in range(len(back) - 1, -1, -1):
        label = back[n][label]
        labels[n] = label
    return labels


def train_field(documents: list[tuple[np.ndarray, int]]) -> dict[str, list]:
    """CRF weights by gradient ascent on the likelihood of (line features, label) documents.

    All lines of a document share its label.  Long documents are cut into
    stretches, and those of equal length are processed side by side.  Both
    labels weigh the same in total.
    """
    state, moves = np.array(UNTRAINED["state"]), np.array(UNTRAINED["moves"])
    if len({label for _, label in documents}) < 2:
        return UNTRAINED
    share = np.mean([label for _, label in documents])
    groups: dict[int, list[tuple[np.ndarray, int]]] = {}
    for features, label in documents:
        for at in range(0, len(features), STRETCH_LINES):
            stretch = features[at : at + STRETCH_LINES]
            groups.setdefault(len(stretch), []).append((stretch, label))
    batches = [(np.stack([f for f, _ in group]), np.array([y for _, y in group])) for group in groups.values()]
    lines = sum(features.shape[0] * features.shape[1] for features, _ in batches)
    for _ in range(TRAINING_STEPS):
        slope, moved = -SMOOTHING * state, np.zeros((2, 2))
        for features, labels in batches:
            weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))[:, None] / lines
            scores = np.stack([np.zeros(features.shape[:2]), features @ state], axis=2)
            ahead, behind = [scores[:, 0]], [np.zeros((len(labels), 2))]
            for n in range(1, scores.shape[1]):
                ahead.append(scores[:, n] + np.logaddexp.reduce(ahead[-1][:, :, None] + moves, axis=1))
                following = (scores[:, -n] + behind[-1])[:, None, :]
                behind.append(np.logaddexp.reduce(moves + following, axis=2))
            behind.reverse()
            total = np.logaddexp.reduce(ahead[-1], axis=1)[:, None]
            content = np.stack([np.exp(a[:, 1] + b[:, 1] - total[:, 0]) for a, b in zip(ahead, behind, strict=True)], axis=1)
            slope += np.einsum("dl,dlf->f", (labels[:, None] - content) * weight, features)
            for n in range(1, scores.shape[1]):
                joint = ahead[n - 1][:, :, None] + moves + (scores[:, n] + behind[n])[:, None, :] - total[:, :, None]
                moved -= (np.exp(joint) * weight[:, :, None]).sum(axis=0)
                for label in (0, 1):
                    moved[label, label] += weight[labels == label].sum()
        state, moves = state + LEARNING_RATE * slope * len(FEATURES), moves + LEARNING_RATE * moved
    return {"state": state.tolist(), "moves": moves.tolist()}


def _features_of(docs: DataFrame) -> DataFrame:
    """(label, values): the flattened line features of labelled whole texts."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(BYTE_BASE), Powers(WORD_BASE)
        for batch in batches:
            values = [line_features(text or b"", powers)[0].astype("<f4").tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.binary())], ["label", "lines"])

    return docs.select(F.col("quality").cast("int").alias("label"), F.col("text").cast("binary")).mapInArrow(
        compute, "label int, lines binary"
    )


def train_from_labels(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> dict[str, list]:
    """Train on at most ``training_docs`` documents that ``labels`` (doc_id, quality 0 or 1) covers.

    Without labels of both kinds, fixed weights are returned.
    """
    small_batches(docs.sparkSession)
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    rows = _features_of(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).collect()
    documents = [(np.frombuffer(row.lines, "<f4").reshape(-1, len(FEATURES)), row.label) for row in rows]
    return train_field([(lines.astype(float), label) for lines, label in documents if len(lines)])


def _verdicts(texts: list[bytes | None], field: dict[str, list], powers: tuple[Powers, Powers]) -> list[tuple]:
    """Per text: the base counts, whether the base rules fail, the share of words in content lines, and whether it stays."""
    state, moves = np.array(field["state"]), np.array(field["moves"])
    rows = []
    for text in texts:
        features, words_in, counts = line_features(text or b"", powers)
        n_words = counts["n_words"]
        failed = n_words < LEAST_WORDS or 100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * n_words
        share = 0.0
        if n_words:
            scores = np.stack([np.zeros(len(features)), features @ state], axis=1)
            share = float(words_in[viterbi(scores, moves)].sum() / n_words)
        rows.append((*counts.values(), failed, share, not failed and share >= CONTENT_SHARE))
    return rows


def judge_quality(docs: DataFrame, field: dict[str, list]) -> DataFrame:
    """One row per document with the base counts, ``base_failed``, ``content_share`` and ``kept``.

    Only ``doc_id`` and ``text`` are read.  Null and empty texts have no
    words, so they fail the base rules.  A line counts as repeated
    (``n_dup_lines``) if it holds a word and equals an earlier line exactly.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(BYTE_BASE), Powers(WORD_BASE)
        for batch in batches:
            rows = _verdicts(batch.column(1).to_pylist(), field, powers)
            if rows:
                types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names += ["base_failed", "content_share", "kept"]
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    counts = ", ".join(f"{name} long" for name in names[:6])
    return texts.mapInArrow(judge, f"{counts}, base_failed boolean, content_share double, kept boolean")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with their columns unchanged.

    Each row is judged by its own text, whether its doc_id is missing or
    shared with other rows.
    """
    field = train_from_labels(docs, labels)

    @F.pandas_udf("boolean")
    def stays(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        powers = Powers(BYTE_BASE), Powers(WORD_BASE)
        for texts in batches:
            yield pd.Series([row[-1] for row in _verdicts(texts.tolist(), field, powers)], dtype=bool)

    small_batches(docs.sparkSession)
    return docs.where(stays(F.col("text").cast("binary")))
