"""A quality classifier for documents: averaged subword embeddings, trained here.

Each document is the average of learned vectors, one for each hashed word,
pair of neighbouring words and short run of characters; a softmax over that
average gives the chance of each class. Training is plain stochastic gradient
descent in numpy on a bounded sample of labelled rows. As averaging and the
output layer are both linear, scoring adds up one number per n-gram.

Texts are read whole. Null and empty texts have no words or characters of
their own and get the score of an empty document. Labels that are null, and
labelled rows without a document, teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 18
# Texts are cut into n-grams in slices of about this many bytes, to bound memory.
SLICE_BYTES = 1 << 18
# Marks around each text, so that the first and last words have neighbours too.
START, END = b"\x02  ", b" \x03\n"
MIX, PAIR, REPEATED = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
# Odd multipliers by position within a word; they repeat after 64 bytes.
POSITIONS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes * MIX) >> np.uint64(64 - BUCKET_BITS)


def ngrams(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram, the buckets of all texts in a row and where each text's begin.

    The kinds are runs of 3 and of 4 bytes, words, and pairs of words. A word
    followed by itself counts as one pair whatever the word, since endless
    repetition marks a text more than what it repeats. Each text has at least
    one n-gram of every kind.
    """
    marked = [START + t + END for t in texts]
    # The start of one more text follows, so that the last text ends like the others.
    data = np.frombuffer(b"".join([*marked, START]), np.uint8)
    starts = np.cumsum([0] + [len(t) for t in marked[:-1]])
    two = data[:-1].astype(np.uint64) | (data[1:].astype(np.uint64) << np.uint64(8))
    four = two[:-2] | (two[2:] << np.uint64(16))
    out = [(_bucket((four & np.uint64(0xFFFFFF)) + np.uint64(1 << 40)), starts), (_bucket(four), starts)]
    space = (data == 32) | ((data >= 9) & (data <= 13))
    first = ~space
    first[1:] &= space[:-1]
    at = np.flatnonzero(first)
    index = np.arange(len(data))
    within = index - np.maximum.accumulate(np.where(first, index, 0))
    letters = (data.astype(np.uint64) + np.uint64(1)) * POSITIONS[within & 63]
    letters[space] = 0
    words = np.add.reduceat(letters, at)
    words ^= words >> np.uint64(29)
    of_word = np.searchsorted(at, starts)
    pairs = np.where(words[:-1] == words[1:], REPEATED, words[:-1] * PAIR + words[1:])
    pairs ^= pairs >> np.uint64(31)
    return [*out, (_bucket(words[:-1]), of_word), (_bucket(pairs), of_word)]


def _slices(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        raw = (text or "").encode()
        if held and size + len(raw) > SLICE_BYTES:
            yield held
            held, size = [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield held


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def train(texts: list[str | None], labels: list[int], dim: int = 8, epochs: int = 5, rate: float = 20.0,
          seed: int = 1) -> tuple[np.ndarray, float]:
    """Fits the classifier and returns what scoring needs: each bucket's share
    in the log-odds of class 1, and the log-odds of none."""
    rng = np.random.default_rng(seed)
    rows = []
    for text in texts:
        found = np.concatenate([b for b, _ in ngrams([(text or "").encode()])])
        buckets, counts = np.unique(found, return_counts=True)
        rows.append((buckets.astype(np.int64), (counts / counts.sum()).astype(np.float32)))
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BUCKET_BITS, dim)).astype(np.float32)
    output, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    output[:, 1] = rng.uniform(-1, 1, dim)
    steps, step = max(1, epochs * len(rows)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            buckets, share = rows[i]
            speed = np.float32(rate * (1 - step / steps))
            step += 1
            average = share @ vectors[buckets]
            error = _softmax(average @ output + bias).astype(np.float32)
            error[labels[i]] -= 1
            back = output @ error
            output -= speed * np.float32(0.01) * np.outer(average, error)
            bias -= speed * np.float32(0.001) * error
            vectors[buckets] -= speed * share[:, None] * back
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def log_odds(texts: Iterable[str | None], model: tuple[np.ndarray, float]) -> np.ndarray:
    """The log-odds of class 1 for each text."""
    shares, bias = model
    out = []
    for part in _slices(texts):
        total, count = np.zeros(len(part)), np.zeros(len(part))
        for buckets, starts in ngrams(part):
            total += np.add.reduceat(shares[buckets], starts, dtype=np.float64)
            count += np.diff(np.append(starts, len(buckets)))
        out.append(total / count + bias)
    return np.concatenate(out) if out else np.zeros(0)


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
        max_rows: int = 4000) -> tuple[np.ndarray, float]:
    """Trains on up to `max_rows` labelled documents, chosen by a hash of their key.

    The sample's bound also bounds what reaches the driver; give the function
    only those labels it may learn from.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
    sample = known.orderBy(F.xxhash64(key), key, "_label").limit(max_rows)
    rows = documents.select(key, text).join(F.broadcast(sample), key).orderBy(key, "_label", text).collect()
    return train([r[text] for r in rows], [r["_label"] for r in rows])


def score(df: DataFrame, model: tuple[np.ndarray, float], text: str = "text", name: str = "score") -> DataFrame:
    """Adds the chance of class 1 for each whole text, from 0 to 1."""
    held = df.sparkSession.sparkContext.broadcast(model)  # one number per bucket

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        odds = log_odds((t.as_py() for t in texts), held.value)
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return df.withColumn(name, chance(F.col(text)))
