"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either is taken from the line, its two
neighbours and the states of the lines beside it. The marginal probabilities of
the good state, weighted by the lines' lengths, make the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm.hashing import hash_words, mix

_KINDS = np.zeros((6, 256), np.uint8)
_KINDS[0, [*range(65, 91), *range(97, 123), *range(128, 256)]] = 1  # letters, or bytes of other characters
_KINDS[1, 65:91] = 1  # capital letters
_KINDS[2, 48:58] = 1  # digits
_KINDS[3, [*b"!\"#$%&*+/<=>@[\\]^_`{|}~"]] = 1  # signs that are rare in prose
_KINDS[4, [*b".,;:?'()-"]] = 1  # punctuation
_KINDS[5, [9, 10, 11, 12, 13, 32]] = 1  # white space
OWN = 11
#: Features of a line: one constant, its own, and those of the line before and after with a mark where there is none.
FEATURES = 1 + OWN + 2 * (OWN + 1)


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, length in bytes) of every line that is not blank, and the number of such lines of each text."""
    raw = [t.encode("utf-8", "replace") if t else b"" for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b"", b"\0" * 8]), np.uint8)
    breaks = np.flatnonzero(data[:-8] == 10)
    starts, ends = np.r_[0, breaks[:-1] + 1], breaks
    space = _KINDS[5][data]
    first = (space[:-8] == 0) & np.r_[True, space[:-9] == 1]
    word_at = np.flatnonzero(first)
    held = np.searchsorted(word_at, ends) - np.searchsorted(word_at, starts)
    starts, ends, held = starts[held > 0], ends[held > 0], held[held > 0]
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    text = np.searchsorted(text_ends, starts, "right")
    lines = np.bincount(text, minlength=len(texts))
    if not len(starts):
        return np.zeros((0, FEATURES), np.float32), np.zeros(0), lines

    bounds = np.stack([starts, ends], axis=1).ravel()
    counts = np.stack([np.add.reduceat(k[data], bounds, dtype=np.int32)[::2] for k in _KINDS[:5]], axis=1).astype(np.float32)
    size = (ends - starts).astype(np.float32)
    word = hash_words(b"\n".join(raw).split())
    line_of = np.repeat(np.arange(len(starts)), held)
    key = np.sort((line_of.astype(np.uint64) << np.uint64(40)) | (word >> np.uint64(24)))
    distinct = np.bincount((key[np.r_[True, key[1:] != key[:-1]]] >> np.uint64(40)).astype(np.int64), minlength=len(starts))
    first_word = np.cumsum(held) - held
    place = np.arange(len(word)) - np.repeat(first_word, held)
    content = mix(np.add.reduceat(mix(word + place.astype(np.uint64)), first_word) + text.astype(np.uint64))
    _, which, times = np.unique(content, return_inverse=True, return_counts=True)

    letters, n = np.maximum(counts[:, 0], 1), held.astype(np.float32)
    own = np.stack([np.log1p(size) / 5, np.log1p(n) / 3, counts[:, 0] / size, counts[:, 1] / letters, counts[:, 2] / size,
                    np.minimum(counts[:, 3] / n, 3), np.minimum(counts[:, 4] / n, 2), np.minimum(size / n, 40) / 10, distinct / n,
                    np.minimum(n / distinct, 10) / 5, times[which] > 1], axis=1).astype(np.float32)
    begins = np.r_[True, text[1:] != text[:-1]]
    before = np.where(begins[:, None], 0, np.roll(own, 1, axis=0))
    closes = np.r_[begins[1:], True]
    after = np.where(closes[:, None], 0, np.roll(own, -1, axis=0))
    return np.column_stack([np.ones(len(own), np.float32), own, before, begins, after, closes]).astype(np.float32), size, lines


def _steps(lines: np.ndarray) -> list[np.ndarray]:
    """Rows of the first, second, ... lines of all chains, longest chains first."""
    order = np.argsort(-lines, kind="stable")
    starts, ordered = (np.cumsum(lines) - lines)[order], -lines[order]
    return [starts[: np.searchsorted(ordered, -t)] + t for t in range(lines.max(initial=0))]


def marginals(evidence: np.ndarray, change: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected transitions between states (bad, good) over all chains.

    evidence is the log-odds of each line by itself, change the scores of the four transitions.
    """
    local = np.stack([np.zeros(len(evidence)), np.clip(evidence, -30, 30)], axis=1)
    local = np.exp(local - local.max(axis=1, keepdims=True))
    move, steps = np.exp(change), _steps(lines)
    forward, back = np.empty((len(evidence), 2)), np.ones((len(evidence), 2))
    for t, rows in enumerate(steps):
        now = local[rows] * (forward[rows - 1] @ move if t else 1)
        forward[rows] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for rows in steps[:0:-1]:
        ahead = local[rows] * back[rows]
        pair = forward[rows - 1][:, :, None] * move * ahead[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        before = ahead @ move.T
        back[rows - 1] = before / before.sum(axis=1, keepdims=True)
    both = forward * back
    return both[:, 1] / both.sum(axis=1), expected


def _mean_by_text(value: np.ndarray, weight: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Weighted mean for each text; one half where there are no lines."""
    text = np.repeat(np.arange(len(lines)), lines)
    total = np.bincount(text, weight, len(lines))
    return np.where(total > 0, np.bincount(text, value * weight, len(lines)) / np.maximum(total, 1), 0.5)


def _descend(start: np.ndarray, gradient, rounds: int, rate: float) -> np.ndarray:
    """Adam's method."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, rounds + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x -= rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.999**k)) + 1e-8)
    return x


@dataclass
class LineQuality:
    """Weights of the line features, scores of the transitions, and the map from mean marginals to probabilities."""

    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def mean_logit(self, features: np.ndarray, size: np.ndarray, lines: np.ndarray) -> np.ndarray:
        good, _ = marginals(features @ self.weights, self.change, lines)
        mean = np.clip(_mean_by_text(good, size, lines), 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.mean_logit(*line_features(texts)) + self.shift, -30, 30)))

    @classmethod
    def fit(cls, features: np.ndarray, size: np.ndarray, lines: np.ndarray, quality: np.ndarray, rounds: int = 300) -> LineQuality:
        """Learns from texts of known quality (0 or 1), whose lines are taken to be of the same quality.

        Each text weighs the same, however many lines it has.
        """
        truth, text = np.repeat(quality, lines).astype(float), np.repeat(np.arange(len(lines)), lines)
        share = 1 / np.maximum(lines, 1)[text] / max(len(lines), 1)
        # Transitions are held close to even, or the chain would only repeat one state.
        follows = np.r_[False, text[1:] == text[:-1]]
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[np.r_[follows[1:], False]].astype(int), truth[follows].astype(int)), 1)

        def gradient(x: np.ndarray) -> np.ndarray:
            good, expected = marginals(features @ x[4:], x[:4].reshape(2, 2), lines)
            return np.r_[((expected - seen) / max(len(text), 1)).ravel() + 0.03 * x[:4],
                         ((good - truth) * share) @ features + 1e-4 * x[4:]]

        x = _descend(np.zeros(4 + features.shape[1]), gradient, rounds, 0.1)
        model = cls(x[4:], x[:4].reshape(2, 2))
        mean = model.mean_logit(features, size, lines)

        def calibration(x: np.ndarray) -> np.ndarray:
            wrong = 1 / (1 + np.exp(-np.clip(x[0] * mean + x[1], -30, 30))) - quality
            return np.array([(wrong * mean).mean() + 1e-3 * (x[0] - 1), wrong.mean()])

        model.slope, model.shift = map(float, _descend(np.array([1.0, 0.0]), calibration, 500, 0.05))
        return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> LineQuality:
    """A model from docs (doc_id, text) and at most `sample` rows of labels (doc_id, quality), those with the smallest hashes.

    Labels whose quality is neither 0 nor 1 are left out. Without labelled texts of both kinds, every text scores by the
    share of good ones, or one half.
    """
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def features(batches):
        for batch in batches:
            if batch.num_rows:
                x, size, lines = line_features(batch["text"].to_pylist())
                cuts = np.r_[0, np.cumsum(lines)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                     pa.array([size[a:b].astype(np.float32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                     batch["quality"].cast(pa.int32())], ["x", "size", "quality"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(features, "x binary, size binary, quality int").collect())
    quality = np.array([r.quality for r in rows], float)
    if len(set(quality.tolist())) < 2:
        share = np.clip(quality.mean() if len(rows) else 0.5, 1e-3, 1 - 1e-3)
        return LineQuality(np.zeros(FEATURES), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    x = np.frombuffer(b"".join(r.x for r in rows), np.float32).reshape(-1, FEATURES)
    size = np.frombuffer(b"".join(r.size for r in rows), np.float32)
    lines = np.array([len(r.size) // 4 for r in rows])
    return LineQuality.fit(x, size, lines, quality)


def score_quality(docs: DataFrame, model: LineQuality) -> DataFrame:
    """docs with a column score from 0 (bad) to 1 (good), in place of one of that name.

    Texts without words (null, empty, blank) score what a mean marginal of one half stands for.
    """
    kept = docs.drop("score")

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(part["text"].to_pylist()))],
                                                 [*part.schema.names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{schema}, score double")
