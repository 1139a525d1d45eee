"""Languages of a text, as a mixture found by expectation-maximisation.

Every word has a likelihood under each language, from the character trigrams
around its letters.  Expectation-maximisation finds the proportions in which the
languages explain a text's words.  More languages always explain more, so each
one has to raise the log-likelihood by more than a penalty that grows with the
number of words (Bayesian information criterion); languages are tried in the
order of their proportions.

Trigrams are counted over all training texts, in Spark; the model has
``2^HASH_BITS`` numbers a language.

Defined results: a null text, or one without a letter, has no language; so has
every text if nothing could be learned.  Training rows with a null language are
left out.  Languages that explain a text equally well are taken in the order of
their names.  Texts are read whole; runs of letters longer than ``LONGEST_WORD``
(as in scripts without blanks) are cut into several words.  Equal rows give equal
results.  Input columns named ``languages`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mawsim.llm import arrow_text

HASH_BITS = 16
LONGEST_WORD = 24
RESULT = "languages array<struct<lang: string, share: double>>"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the trigram around every letter, where words start among them, and the text of each word."""
    lowered = [(t or "").lower() + " " for t in texts]
    codes = np.frombuffer((" " + "".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    mixed = (codes[at - 1] * np.uint64(0x9E3779B97F4A7C15) + codes[at]) * np.uint64(0xBF58476D1CE4E5B9) + codes[at + 1]
    hashes = ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    new = np.append(True, np.diff(at) > 1)[:len(at)]
    run = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    starts = np.flatnonzero((np.arange(len(at)) - run) % LONGEST_WORD == 0)
    ends = np.cumsum([len(t) for t in lowered])
    return hashes, starts, np.searchsorted(ends, at[starts] - 1, side="right")


@dataclass
class Model:
    """Names of the languages, their shares of the training texts, and log-likelihoods (trigram, language)."""

    names: list[str]
    prior: np.ndarray
    logs: np.ndarray

    def words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of every word under each language, and the text of each word."""
        hashes, starts, owner = trigrams(texts)
        if not len(starts):
            return np.zeros((0, len(self.names))), owner
        # A letter occurs in three trigrams, so each counts for a third.
        return np.add.reduceat(self.logs[hashes], starts, axis=0, dtype=np.float64) / 3, owner

    def mixtures(self, texts: list[str | None], penalty: float, steps: int) -> list[list[tuple[str, float]]]:
        """Languages of each text with their shares of its words, largest first."""
        found: list[list[tuple[str, float]]] = [[] for _ in texts]
        if not self.names:
            return found
        logs, owner = self.words(texts)
        if not len(logs):
            return found
        used, first, words = np.unique(owner, return_index=True, return_counts=True)
        text = np.repeat(np.arange(len(used)), words)
        highest = logs.max(axis=1)
        likely = np.exp(logs - highest[:, None])
        base = np.add.reduceat(highest, first)

        def maximise(allowed: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Shares of the allowed languages, and the log-likelihood that they reach."""
            rows = np.isin(text, texts) if len(texts) < len(used) else slice(None)
            chance, size = likely[rows], words[texts]
            start, place = np.cumsum(size) - size, np.repeat(np.arange(len(texts)), size)
            # The prior counts as much as one word.
            known = self.prior * allowed
            known /= known.sum(axis=1, keepdims=True)
            shares = known
            for _ in range(steps):
                parts = chance * shares[place]
                parts /= np.maximum(parts.sum(axis=1, keepdims=True), 1e-300)
                shares = (np.add.reduceat(parts, start, axis=0) + known) / (size + 1)[:, None]
            reached = np.log(np.maximum((chance * shares[place]).sum(axis=1), 1e-300))
            return shares, base[texts] + np.add.reduceat(reached, start)

        everything = np.arange(len(used))
        shares, _ = maximise(np.ones((len(used), len(self.names))), everything)
        order = np.argsort(-shares, axis=1, kind="stable")
        rank = np.argsort(order, axis=1, kind="stable")
        best, reached = maximise(rank < 1, everything)
        open_texts = everything
        for size in range(2, len(self.names) + 1):
            more, level = maximise((rank < size)[open_texts], open_texts)
            better = level - reached[open_texts] > penalty * np.log(words[open_texts] + 1)
            open_texts = open_texts[better]
            if not len(open_texts):
                break
            best[open_texts], reached[open_texts] = more[better], level[better]
        for i, row in zip(used, best):
            found[i] = [(self.names[k], float(row[k])) for k in np.argsort(-row, kind="stable") if row[k] > 0]
        return found


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.1) -> Model:
    """Count the trigrams of every language over all texts whose language is given."""
    docs = docs.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in arrow_text.slices(batches, "text"):
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = batch.column("text").to_pylist()
            for name in set(names):
                own = [texts[i] for i in np.flatnonzero(names == name)]
                counts = seen.setdefault(name, np.zeros((1 << HASH_BITS) + 1, np.int64))
                counts[:-1] += np.bincount(trigrams(own)[0], minlength=1 << HASH_BITS)
                counts[-1] += len(own)
        for name, counts in seen.items():
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(held), pa.string()), pa.array(held), pa.array(counts[held])],
                                             ["lang", "gram", "n"])

    counted = (docs.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
               .toArrow().to_pydict())
    names = sorted(set(counted["lang"]))
    table = np.zeros(((1 << HASH_BITS) + 1, len(names)))
    table[counted["gram"], np.searchsorted(names, counted["lang"]) if names else []] = counted["n"]
    counts, texts = table[:-1], table[-1]
    logs = np.log(counts + smoothing) - np.log(counts.sum(axis=0) + smoothing * len(counts))
    return Model(names, texts / max(texts.sum(), 1), logs.astype(np.float32))


def mixtures(docs: DataFrame, model: Model, text_col: str = "text", keep: list[str] | None = None,
             penalty: float = 1.0, steps: int = 12) -> DataFrame:
    """Adds ``languages``: those of each text with their shares of its words, largest first."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
    return arrow_text.add_columns(docs, text_col, RESULT, lambda texts: [pa.array(
        [[{"lang": name, "share": share} for name, share in row] for row in shared.value.mixtures(texts.to_pylist(), penalty, steps)],
        kind)], keep)
