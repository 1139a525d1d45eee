"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

The features of a text are the hashed character n-grams that occur in it.  Each
is scaled by the logarithm of how much more often it occurs in toxic than in
clean labelled texts, and a logistic regression is fitted on the scaled
features (Wang and Manning, 2012).  Counting and scoring run in Spark; the
regression runs on the driver over at most ``train_rows`` labelled texts and
``features`` n-grams.

Defined results: null text is scored as empty; without labelled texts every
score is 0; a document labelled twice counts as toxic if one label says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mawsim.llm import arrow_text
from mawsim.session import checkpoint_root

SIZES = (3, 4, 5)
HASH_BITS = 20
STEP = np.uint64(0x9E3779B97F4A7C15)


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the hash bucket at every character and the text it belongs to."""
    # Blanks between texts keep n-grams from reaching into the next one.
    gap = " " * max(SIZES)
    data = np.frombuffer((gap.join(texts) + gap).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    # Lower-casing may lengthen a text, so ends are taken from the lower-cased ones.
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), [len(t.lower()) + len(gap) for t in texts])
    codes = data.astype(np.uint64) + np.uint64(1)
    rolling = codes.copy()
    for n in range(2, max(SIZES) + 1):
        rolling = rolling[:-1] * STEP + codes[n - 1:]
        if n in SIZES:
            mixed = (rolling ^ (rolling >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * n)
            yield (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64), owner[:len(rolling)]


@dataclass
class Model:
    """Weight of each hash bucket (0: not used) and the constant term."""

    weights: np.ndarray
    bias: float

    def present(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (text, bucket) of the used n-grams that occur, each once."""
        used, keys = self.weights != 0, []
        for buckets, owner in ngrams(texts):
            hit = np.flatnonzero(used[buckets])
            keys.append(owner[hit] << HASH_BITS | buckets[hit])
        keys = np.unique(np.concatenate(keys))
        return keys >> HASH_BITS, keys & ((1 << HASH_BITS) - 1)

    def scores(self, texts: list[str]) -> np.ndarray:
        if not np.isfinite(self.bias):
            return np.zeros(len(texts))
        owner, buckets = self.present(texts)
        total = self.bias + np.bincount(owner, self.weights[buckets], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _ratios(labelled: DataFrame, text_col: str, features: int) -> np.ndarray:
    """Log-count ratio of the ``features`` n-grams that tell the classes apart best; 0 for all others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in arrow_text.slices(batches, text_col):
            toxic = batch.column("__toxic").to_numpy(zero_copy_only=False)
            for buckets, owner in ngrams([t or "" for t in batch.column(text_col).to_pylist()]):
                keys = np.unique(owner << HASH_BITS | buckets)
                np.add.at(seen, (toxic[keys >> HASH_BITS], keys & ((1 << HASH_BITS) - 1)), 1)
        held = np.flatnonzero(seen.any(axis=0))
        for start in range(0, len(held), 100_000):
            part = held[start:start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(seen[0][part]), pa.array(seen[1][part])],
                                             ["bucket", "clean", "toxic"])

    counts = (labelled.mapInArrow(count, "bucket long, clean int, toxic int").groupBy("bucket")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    sizes = {r["__toxic"]: r["count"] for r in labelled.groupBy("__toxic").count().collect()}
    clean, toxic = F.col("clean") / max(sizes.get(0, 0), 1), F.col("toxic") / max(sizes.get(1, 0), 1)
    strength = F.abs(toxic - clean) / F.sqrt((F.col("clean") + F.col("toxic") + 1.0))
    ratio = F.log((F.col("toxic") + 1) / (sizes.get(1, 0) + 2)) - F.log((F.col("clean") + 1) / (sizes.get(0, 0) + 2))
    best = (counts.filter(F.col("clean") + F.col("toxic") >= 3)
            .select("bucket", ratio.alias("ratio"), (strength * F.sqrt(F.lit(1.0) * sum(sizes.values()))).alias("strength"))
            .orderBy(F.desc("strength"), "bucket").limit(features).collect())
    ratios = np.zeros(1 << HASH_BITS)
    ratios[[r["bucket"] for r in best]] = [r["ratio"] or 1e-9 for r in best]
    return ratios


def _regression(owner: np.ndarray, column: np.ndarray, scale: np.ndarray, toxic: np.ndarray, penalty: float,
                steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on binary features times ``scale``, by accelerated gradient steps."""
    rows, width = len(toxic), len(scale)
    weights, bias = np.zeros(width), float(np.log((toxic.mean() + 1e-3) / (1 - toxic.mean() + 1e-3)))
    point, offset, value = weights.copy(), bias, scale[column]
    rate = 4 * rows / max(np.bincount(owner, value * value, rows).sum(), rows)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(offset + np.bincount(owner, value * point[column], rows)))) - toxic
        slope = np.bincount(column, value * error[owner], width) / rows + penalty * point
        new, new_bias, pull = point - rate * slope, offset - error.mean(), (step - 1) / (step + 2)
        point, offset = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias = new, new_bias
    return weights * scale, bias


def train(docs: DataFrame, labels: DataFrame, train_rows: int = 20_000, features: int = 4096, penalty: float = 1e-3,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit on the labelled documents, at most ``train_rows`` of them, chosen by a hash of their ids."""
    checkpoint_root(docs.sparkSession)
    chosen = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .groupBy(id_col).agg(F.max(label_col).cast("int").alias("__toxic"))
              .orderBy(F.xxhash64(id_col), id_col).limit(train_rows))
    labelled = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(text_col, "__toxic")
    labelled = labelled.repartition(8).checkpoint()
    ratios = _ratios(labelled, text_col, features)
    rough = Model(ratios, 0.0)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.slices(batches, text_col):
            owner, buckets = rough.present([t or "" for t in batch.column(text_col).to_pylist()])
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("__toxic"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(buckets, pa.int32()))],
                ["toxic", "buckets"])

    table = labelled.mapInArrow(present, "toxic int, buckets array<int>").toArrow()
    if not table.num_rows:
        return Model(ratios, -np.inf)
    lists = table.column("buckets").combine_chunks()
    buckets, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    names = np.flatnonzero(ratios)
    weights, bias = _regression(np.repeat(np.arange(len(sizes)), sizes), np.searchsorted(names, buckets), ratios[names],
                                table.column("toxic").to_numpy().astype(float), penalty)
    fitted = np.zeros_like(ratios)
    fitted[names] = weights
    return Model(fitted, bias)


def score(docs: DataFrame, model: Model, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``toxicity``, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return arrow_text.add_columns(docs, text_col, "toxicity double", lambda texts: [
        pa.array(shared.value.scores([t or "" for t in texts.to_pylist()]))], keep)
