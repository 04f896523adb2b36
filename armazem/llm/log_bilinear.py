"""Scores of whole texts under a log-bilinear neural language model.

The vectors of the two words before a token, each through a matrix of its own, add
up to a prediction of the token's vector. Shards of the training texts each fit
the model by noise-contrastive estimation in numpy, and their parameters are
averaged. For scores, matrix products over whole batches of contexts give log
probabilities that are normalised over all words of the corpus: the most frequent
words are predicted one by one, every other word by its class, which depends on the
context, and then by its share of the class in the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm.frames import stored
from armazem.llm.hashing import hash_words, words

#: Words that the model predicts one by one, classes of all others, and words whose counts every task knows.
VOCABULARY, CLASSES, KNOWN = 2046, 254, 1 << 16
PLACES = VOCABULARY + CLASSES
WIDTH, BATCH, NOISE = 24, 4096, 64
#: Tokens that one shard of the training texts has; from so many shards on, they grow with the corpus instead.
SHARD_TOKENS, MOST_SHARDS = 1 << 22, 100_000
#: A corpus with fewer tokens is gone through again, up to so many times.
LEAST_TOKENS, MOST_ROUNDS = 1 << 20, 8


def word_ids(found: list[bytes]) -> np.ndarray:
    """Hashes of words. The last byte is the word's class: words that end in the same two bytes share one."""
    ends = np.frombuffer(b"".join([w[-2:].rjust(2) for w in found]), "<u2") % CLASSES
    return hash_words(found) & np.uint64(0xFFFFFFFFFFFFFF00) | ends.astype(np.uint64)


_END = word_ids([b" "])[0]  # no word is white space


@dataclass
class Counts:
    """Frequent words (sorted ids) with their training counts, and for each class the tokens and distinct words in training."""

    known: np.ndarray
    counts: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    def __post_init__(self):
        order = np.argsort(-self.counts, kind="stable")[:VOCABULARY]
        group = (self.known & np.uint64(0xFF)).astype(np.int64)
        self.place = VOCABULARY + group
        self.place[order] = np.arange(len(order))
        self.log_counts = np.log10(self.counts + 0.5)
        self.tokens = int(self.class_tokens.sum())
        self.total = self.tokens + 0.5 * (int(self.class_words.sum()) + 1)
        weight = np.zeros(PLACES)
        weight[: len(order)] = self.counts[order] + 0.5
        #: Each class also holds one word never seen.
        weight[VOCABULARY:] = self.class_tokens + 0.5 * self.class_words + 0.5 - np.bincount(group[order], weight[: len(order)], CLASSES)
        self.log_class = np.log10(weight[VOCABULARY:])
        self.share = weight / weight.sum()


def token_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of texts (text): hashes of words and of the end of a text, and how often each occurs."""

    def count(batches):
        held, size = [], 0

        def flush():
            word, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                held.append(np.append(word_ids(words(text)), _END))
                size += len(held[-1])
                if size > 1 << 22:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _encoded(docs: DataFrame, counts: Counts) -> DataFrame:
    """Each text as places in the vocabulary, what its known words add to the scores, and its other words."""

    def encode(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                rows: list[tuple] = []
                for text in part["text"].to_pylist():
                    w = np.append(word_ids(words(text)), _END)
                    at = np.minimum(np.searchsorted(counts.known, w), max(len(counts.known) - 1, 0))
                    hit = counts.known[at] == w if len(counts.known) else np.zeros(len(w), bool)
                    place = VOCABULARY + (w & np.uint64(0xFF)).astype(np.int64)
                    place[hit] = counts.place[at[hit]]
                    logs = counts.log_counts[at[hit]]
                    classes = place[place >= VOCABULARY] - VOCABULARY
                    rows.append((len(w), int(hit.sum()), logs.sum(), logs[place[hit] >= VOCABULARY].sum(), counts.log_class[classes].sum(),
                                 place.astype("<u2").tobytes(), w[~hit].view(np.int64)))
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.int64())]
                names = ["n_tokens", "n_known", "logs", "outside_logs", "class_logs", "places", "rare"]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["doc_id"], part["training"], *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                    ["row", "doc_id", "training", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "training", "text").mapInArrow(
        encode, f"row long, doc_id {kind}, training boolean, n_tokens long, n_known long, logs double, outside_logs double, "
                "class_logs double, places binary, rare array<long>")


_START = PLACES  # stands before the first word of a text
_SHAPES = {"context": (PLACES + 1, WIDTH), "first": (WIDTH, WIDTH), "second": (WIDTH, WIDTH), "target": (PLACES, WIDTH),
           "bias": (PLACES,)}


class LogBilinear:
    """The parameters, as one array `flat` of which the others are parts."""

    def __init__(self, flat: np.ndarray):
        self.flat, at = flat, 0
        for name, shape in _SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, flat[at : at + size].reshape(shape))
            at += size

    @classmethod
    def new(cls, share: np.ndarray) -> LogBilinear:
        """Predicts each word by its share, whatever the context."""
        model, random = cls(np.zeros(sum(int(np.prod(s)) for s in _SHAPES.values()), np.float32)), np.random.default_rng(1)
        model.context[:] = random.normal(0, 0.1, model.context.shape)
        model.target[:] = random.normal(0, 0.01, model.target.shape)
        model.first[:], model.second[:] = np.eye(WIDTH), np.eye(WIDTH) / 2
        model.bias[:] = np.log(np.maximum(share, 1e-12))
        return model

    def predicted(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The predicted vector after the words `one` (just before) and `two` (before that)."""
        return self.context[one] @ self.first + self.context[two] @ self.second

    def fit(self, contexts: tuple[np.ndarray, np.ndarray], target: np.ndarray, share: np.ndarray, rate: float = 0.02) -> None:
        """One pass of noise-contrastive estimation over tokens in random order; each batch has noise words in common."""
        random, cumulated = np.random.default_rng(2), np.cumsum(share)
        log_noise = np.log(np.maximum(share, 1e-12)).astype(np.float32)
        grad, square = LogBilinear(np.zeros_like(self.flat)), np.full_like(self.flat, 1e-6)
        order = random.permutation(len(target))
        for start in range(0, len(order), BATCH):
            at = order[start : start + BATCH]
            one, two, true = contexts[0][at], contexts[1][at], target[at]
            noise = np.minimum(np.searchsorted(cumulated, random.random(NOISE)), PLACES - 1)
            near, far = self.context[one], self.context[two]
            guess, vectors = near @ self.first + far @ self.second, self.target[true]
            # Log-odds that a word is from the text and not one of the noise words.
            real = np.einsum("ij,ij->i", guess, vectors) + self.bias[true] - log_noise[true] - np.float32(np.log(NOISE))
            false = guess @ self.target[noise].T + (self.bias[noise] - log_noise[noise] - np.float32(np.log(NOISE)))
            real_error = -1 / (1 + np.exp(np.clip(real, -30, 30)))
            false_error = 1 / (1 + np.exp(-np.clip(false, -30, 30)))
            back = real_error[:, None] * vectors + false_error @ self.target[noise]

            grad.flat[:] = 0
            _add_rows(grad.target, true, real_error[:, None] * guess)
            np.add.at(grad.target, noise, false_error.T @ guess)
            grad.bias += np.bincount(true, real_error, len(grad.bias)).astype(np.float32)
            np.add.at(grad.bias, noise, false_error.sum(0))
            _add_rows(grad.context, one, back @ self.first.T)
            _add_rows(grad.context, two, back @ self.second.T)
            grad.first += near.T @ back
            grad.second += far.T @ back
            grad.flat /= len(at)
            square += grad.flat * grad.flat
            self.flat -= rate * grad.flat / np.sqrt(square)

    def log_probabilities(self, one: np.ndarray, two: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of each token; each distinct context is normalised once."""
        code, which = np.unique(one * (_START + 1) + two, return_inverse=True)
        one, two = np.divmod(code, _START + 1)
        guess, norm = self.predicted(one, two), np.empty(len(code), np.float32)
        for start in range(0, len(code), 512):
            scores = guess[start : start + 512] @ self.target.T
            scores += self.bias
            top = scores.max(axis=1, keepdims=True)
            scores -= top
            np.exp(scores, out=scores)
            norm[start : start + 512] = np.log(scores.sum(axis=1)) + top[:, 0]
        out = np.empty(len(target), np.float32)
        for start in range(0, len(target), 1 << 16):
            part = slice(start, start + (1 << 16))
            out[part] = np.einsum("ij,ij->i", guess[which[part]], self.target[target[part]]) + self.bias[target[part]] - norm[which[part]]
        return out


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    order = np.argsort(rows, kind="stable")
    held, first = np.unique(rows[order], return_index=True)
    total[held] += np.add.reduceat(values[order], first, axis=0)


def _contexts(places: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every token of some texts: the places of the two words before it and its own, and the first token of each text."""
    size = np.array([len(p) // 2 for p in places])
    own, first = np.frombuffer(b"".join(places), "<u2").astype(np.int64), np.cumsum(size) - size
    one, two = np.roll(own, 1), np.roll(own, 2)
    one[first] = two[first] = _START
    two[first[size > 1] + 1] = _START
    return one, two, own, first


def _slices(batches, column: str, size: int):
    """Record batches cut so that a column of bytes has about `size` of them."""
    for batch in batches:
        ends, start = np.cumsum([len(x) for x in batch[column].to_pylist()]), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + size)))
            yield batch.slice(start, end - start)
            start = end


def fit_model(encoded: DataFrame, counts: Counts) -> LogBilinear:
    """The average of models that each shard of the encoded training texts fits from the same start.

    Shards and passes follow from the corpus alone, not from how its rows are stored.
    """
    shards = min(MOST_SHARDS, -(-counts.tokens // SHARD_TOKENS)) or 1
    passes = max(1, min(MOST_ROUNDS, LEAST_TOKENS // max(counts.tokens, 1)))

    def train(batches):
        model, seen, held = LogBilinear.new(counts.share), 0, []
        for part in _slices(batches, "places", 1 << 22):
            one, two, target, _ = _contexts(part["places"].to_pylist())
            model.fit((one, two), target, counts.share)
            seen += len(target)
            if passes > 1:  # then the whole corpus is small
                held.append(((one, two), target))
        for _ in range(passes - 1):
            for context, target in held:
                model.fit(context, target, counts.share)
        if seen:
            n = np.full(len(model.flat), float(seen))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n), dtype=np.int32)), pa.array(model.flat * n), pa.array(n)], ["k", "x", "n"])

    rows = (encoded.where("training").select("doc_id", "places").repartition(shards, "doc_id", "places")
            .sortWithinPartitions("doc_id", "places").mapInArrow(train, "k int, x double, n double")
            .groupBy("k").agg((F.sum("x") / F.sum("n")).alias("x")).toPandas())
    model = LogBilinear.new(counts.share)
    model.flat[rows["k"].to_numpy(np.int64)] = rows["x"]
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of the texts of docs (doc_id, text, training boolean), learnt from the rows with training.

    Tokens are the words of a text, A-Z in lower case, and its end. Returns for each row doc_id, n_tokens, n_known (tokens
    that occur in training), train_tokens, base_score (by smoothed counts alone) and score (by the model). A null or empty
    text is only its end; a row whose training is null is not learnt from. Without training rows both scores are those of
    unseen tokens. All counts cover all training texts.
    """
    table = stored(token_counts(docs.where("training")), "counts")
    classes = table.groupBy(F.col("word").bitwiseAND(0xFF).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    totals = [np.bincount(classes["class"].astype(int), classes[c].astype(float), CLASSES) for c in ("n", "words")]
    # The most frequent words, as many whole ranges of counts as hold at most KNOWN of them.
    ranges = table.groupBy(F.floor(F.log2("n") * 16).alias("range")).count().orderBy(F.desc("range")).collect()
    held = np.cumsum([r["count"] for r in ranges])
    least = ranges[int((held <= KNOWN).sum()) - 1]["range"] if len(held) and held[0] <= KNOWN else 1 << 20
    rows = table.where(F.floor(F.log2("n") * 16) >= least).toPandas()
    known = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    counts = Counts(known[order], rows["n"].to_numpy(np.int64)[order], *totals)
    encoded = stored(_encoded(docs, counts), "encoded")
    model = fit_model(encoded, counts)

    def score(batches):
        for part in _slices(batches, "places", 1 << 22):
            one, two, target, first = _contexts(part["places"].to_pylist())
            total = np.add.reduceat(model.log_probabilities(one, two, target).astype(np.float64), first) / np.log(10)
            yield pa.RecordBatch.from_arrays([part["row"], pa.array(total)], ["row", "model"])

    # Rarer words get their counts by a join; none of them is frequent enough to burden a task.
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(table, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("n").alias("rare_known")))
    zero = F.lit(0.0)
    scores = encoded.select("row", "places").mapInArrow(score, "row long, model double")
    return (encoded.drop("places", "rare").join(scores, "row").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(counts.tokens).cast("long").alias("train_tokens"),
                    (F.col("logs") + F.coalesce("rare_logs", zero) - F.col("n_tokens") * float(np.log10(counts.total))).alias("base_score"),
                    (F.col("model") + F.col("outside_logs") + F.coalesce("rare_logs", zero) - F.col("class_logs")).alias("score"), "training"))
