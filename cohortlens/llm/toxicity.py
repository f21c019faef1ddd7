"""Toxicity classifier learned from confirmed toxic examples and unlabelled text.

Only toxic examples are confirmed; everything else is unlabelled and itself holds some toxic text.
Training therefore minimises the non-negative positive-unlabelled risk: with the class prior p, the
loss of treating unlabelled text as clean is corrected by subtracting p times the same loss over
the toxic examples, and the corrected part may not fall below zero.

The model is a small committee of logistic classifiers over hashed words, each trained with numpy
in a task of its own on a different part of the examples. The examples are a bounded sample, chosen
by a hash of the id (``MAX_EXAMPLES`` toxic and as many unlabelled); the prior is counted over all
labels given. Scores use nothing but the text, read whole. An empty or NULL text gets the score of
a document without any words, and an absent toxic example or label makes every score 0.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.hashing import row_runs, text_bytes, word_hashes
from cohortlens.workspace import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EXAMPLES = 10_000

# The share of toxic texts is taken to be at most this, as the risk isn't defined without clean ones.
MOST_TOXIC = 0.999
MEMBERS = 3
BUCKET_BITS = 18
MIN_DEVIATIONS = 3.5
STEPS = 300
RATE = 0.1
DECAY = 1e-5

# Letters (and all non-ASCII bytes) form words; digits and punctuation separate them.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, word bucket) for each distinct bucket of each text, sorted."""
    words, at = word_hashes(*text_bytes(column), separators=NOT_LETTERS)
    text = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at))
    keys = np.unique((text << np.uint64(BUCKET_BITS)) | (words >> np.uint64(64 - BUCKET_BITS)))
    return (keys >> np.uint64(BUCKET_BITS)).astype(np.int64), (keys & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def telling_buckets(bucket: np.ndarray, in_toxic: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Which buckets occur in toxic and other texts at clearly different rates. Rare words, which a
    model could only learn by heart, don't."""
    a = np.bincount(bucket[in_toxic], minlength=1 << BUCKET_BITS) / n_toxic
    b = np.bincount(bucket[~in_toxic], minlength=1 << BUCKET_BITS) / n_other
    rate = (a * n_toxic + b * n_other) / (n_toxic + n_other)
    return np.abs(a - b) > MIN_DEVIATIONS * np.sqrt(rate * (1 - rate) * (1 / n_toxic + 1 / n_other))


def fit_weights(text: np.ndarray, bucket: np.ndarray, toxic: np.ndarray, prior: float) -> np.ndarray:
    """Weights by bucket, and last the intercept, that minimise the non-negative risk. ``text`` and
    ``bucket`` are as from ``word_buckets``; ``toxic`` marks the confirmed texts."""
    size = 1 << BUCKET_BITS
    n, n_toxic = len(toxic), max(1, int(toxic.sum()))
    n_other = max(1, n - n_toxic)
    telling = telling_buckets(bucket, toxic[text], n_toxic, n_other)
    text, bucket = text[telling[bucket]], bucket[telling[bucket]]
    used, column = np.unique(bucket, return_inverse=True)
    w = np.zeros(len(used) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        score = np.bincount(text, weights=w[column], minlength=n) + w[-1]
        p = sigmoid(score)
        as_clean = np.logaddexp(0, score)
        clean_risk = as_clean[~toxic].sum() / n_other - prior * as_clean[toxic].sum() / n_toxic
        # d/dscore of each text's part in the risk; a negative clean risk is pushed back up instead.
        slope = np.where(toxic, -prior * p / n_toxic, p / n_other)
        if clean_risk >= 0:
            slope = slope + np.where(toxic, prior * (p - 1) / n_toxic, 0)
        else:
            slope = -slope
        gradient = np.append(np.bincount(column, weights=slope[text], minlength=len(used)), slope.sum())
        gradient[:-1] += DECAY * w[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        w -= RATE * (1 - step / (STEPS + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(size + 1)
    weights[used], weights[-1] = w[:-1], w[-1]
    return weights


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> np.ndarray:
    """Train on the documents that ``labels`` names; rows whose label is not 1 count as unlabelled.
    Returns one row of weights per committee member."""
    labels = labels.select(F.col(id_column).alias("id"), F.coalesce(F.col(label_column) == 1, F.lit(False)).alias("toxic")).where("id IS NOT NULL")
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    if prior == 0.0:
        return np.zeros((0, (1 << BUCKET_BITS) + 1))
    order = F.xxhash64("id")
    # Unlabelled examples are drawn from all labelled rows, whatever their label says.
    chosen = (
        labels.where("toxic").orderBy(order).limit(MAX_EXAMPLES)
        .unionAll(labels.orderBy(order).limit(MAX_EXAMPLES).withColumn("toxic", F.lit(False)))
        .withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(MEMBERS)))
    )
    examples = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    prior = min(prior, MOST_TOXIC)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in row_runs(batch.column("text")):
                rows = batch.slice(*run)
                text, bucket = word_buckets(rows.column("text"))
                offsets = np.searchsorted(text, np.arange(rows.num_rows + 1))
                buckets = pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(bucket, type=pa.int32()))
                yield pa.RecordBatch.from_arrays([rows.column("toxic"), rows.column("part"), buckets], names=["toxic", "part", "buckets"])

    def train(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        buckets = part.column("buckets").combine_chunks()
        text = np.repeat(np.arange(len(part), dtype=np.int32), pc.list_value_length(buckets).to_numpy())
        weights = fit_weights(text, buckets.flatten().to_numpy(), part.column("toxic").to_numpy(), prior)
        return pa.table({"member": pa.array([key[0].as_py()], type=pa.int32()), "weights": [weights.astype(np.float32).tobytes()]})

    # Each member leaves out one part of the examples.
    featured = stored(examples.mapInArrow(features, "toxic boolean, part bigint, buckets array<int>"), "toxicity-examples")
    members = featured.withColumn("member", F.explode(F.array([F.lit(m) for m in range(MEMBERS)]))).where("part != member")
    fitted = members.groupBy("member").applyInArrow(train, "member int, weights binary").collect()
    return np.array([np.frombuffer(r["weights"], dtype=np.float32) for r in fitted])


def score(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1 (a column of that name is replaced)."""
    docs = docs.drop("toxicity")
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        if len(model.value):
            for first, n in row_runs(texts):
                text, bucket = word_buckets(texts.slice(first, n))
                by_member = [sigmoid(np.bincount(text, weights=w[bucket], minlength=n) + w[-1]) for w in model.value]
                scores[first : first + n] = np.mean(by_member, axis=0)
        return pa.array(scores)

    return docs.withColumn("toxicity", toxicity(F.col(text_column)))
