"""Languages of documents as mixtures.

Letter trigrams are counted for each language. A document's trigrams are taken as
drawn from a mixture of these distributions, whose proportions are found by
expectation maximisation. The likelihood, less a penalty for each language more,
selects the set of languages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def trigrams(text: str) -> np.ndarray:
    """Buckets of the trigrams of bytes in a text's lower-case letters; the rest counts as gaps."""
    b = _FOLD[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:])[b[1:-1] != 32]
    return (code * np.uint32(2654435761)) >> np.uint32(18)


def profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Trigram counts of each language over all rows of labelled (text, lang); null texts and languages are left out.

    Tasks send one count for each language and bucket, so that the result is bounded by the number of languages.
    """

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                total.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total[lang] += np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, counts in total.items():
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held), pa.string()), pa.array(held), pa.array(counts[held])],
                                             ["lang", "bucket", "n"])

    rows = (labelled.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    out = {}
    for lang, part in sorted(rows.groupby("lang"), key=lambda x: x[0]):
        out[lang] = np.bincount(part["bucket"], part["n"], BUCKETS)
    return out


def _mixed(likelihood: np.ndarray, counts: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Proportions of the columns, and the log-likelihood, after some rounds of expectation maximisation."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    total = counts.sum()
    for _ in range(rounds):
        mean = likelihood @ share
        new = share * ((counts / mean) @ likelihood) / total
        done = np.abs(new - share).max() < 1e-3
        share = new
        if done:
            break
    return share, float(counts @ np.log(likelihood @ share))


def languages(grams: np.ndarray, table: np.ndarray, log_table: np.ndarray, prior: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The selected languages by falling proportion, their proportions, and the probability of each as the only one."""
    found = np.bincount(grams, minlength=BUCKETS)
    at = np.flatnonzero(found)
    counts = found[at] / 3  # each letter is in three trigrams
    single = counts @ log_table[at] + prior
    alone = np.exp(single - single.max())
    alone /= alone.sum()
    best, penalty = int(single.argmax()), 0.5 * np.log(max(counts.sum(), 2))
    chosen, shares, value = [best], np.ones(1), single[best] - prior[best]
    if table.shape[1] == 1:
        return chosen, shares, alone
    likelihood = table[at]
    full, bound = _mixed(likelihood, counts, 30)
    # No set of languages fits better than all of them.
    if bound - value > penalty:
        order = np.argsort(-full, kind="stable")
        for n in range(2, len(order) + 1):
            part, fit = _mixed(likelihood[:, order[:n]], counts, 50)
            if fit - value <= penalty * (n - len(chosen)):
                break
            rank = np.argsort(-part, kind="stable")
            chosen, shares, value = order[:n][rank].tolist(), part[rank], fit
    return chosen, shares, alone


def identify(docs: DataFrame, counts: dict[str, np.ndarray]) -> DataFrame:
    """doc_id and languages of each row of docs (doc_id, text), by the trigram counts of `profiles`.

    Returns lang_pred, the language with the largest proportion (ties: the first by name); score, its proportion times
    its probability against the others as the only language; and languages, the proportion of each selected one. Null
    texts and texts without letters are `und` with score 0, as is every text if no language is known.
    """
    names = sorted(counts)
    table = np.stack([(counts[n] + 0.5) / (counts[n].sum() + 0.5 * BUCKETS) for n in names], axis=1) if names else np.zeros((BUCKETS, 0))
    log_table = np.log(table)
    size = np.array([counts[n].sum() for n in names])
    prior = np.log((size + 1) / (size.sum() + len(names)))

    def run(batches):
        for batch in batches:
            out = []
            for text in batch["text"].to_pylist():
                if not names or not text or not any(map(str.isalpha, text)):
                    out.append(("und", 0.0, []))
                    continue
                chosen, shares, alone = languages(trigrams(text), table, log_table, prior)
                score = float(shares[0]) * (float(alone[chosen[0]]) if len(chosen) == 1 else 1.0)
                out.append((names[chosen[0]], min(score, 1.0), [(names[k], float(s)) for k, s in zip(chosen, shares, strict=True)]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([o[0] for o in out], pa.string()), pa.array([o[1] for o in out], pa.float64()),
                 pa.array([o[2] for o in out], pa.map_(pa.string(), pa.float64()))], ["doc_id", "lang_pred", "score", "languages"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, languages map<string,double>")
