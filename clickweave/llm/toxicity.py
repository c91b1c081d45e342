"""Toxicity of documents from the character n-grams of their words.

A word is the mean of the vectors of its character n-grams, so a misspelling that was never seen lies
near the word it came from.  A passage is the mean of its words, and a linear softmax tells how toxic it
is.  Vectors and softmax are trained together in numpy.  A document is as toxic as its worst passage:
few insults in a long text count as much as in a short one.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.llm.words import Words, chunks, ranges, span_hashes, split_words

#: Labelled documents of each label that are used for training.
SAMPLE = 1500
LENGTHS = (3, 4, 5, 6)
#: Words of a passage.
PASSAGE = 8
BUCKETS = 1 << 18
WIDTH = 8
SCALE = 20.0
#: Training documents that must have an n-gram.
SEEN = 5
#: How far an n-gram's log odds must be from even.
TELLING = 0.7
#: Training documents that are taken apart at one time.
PART = 100

TOXICITY = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])


class Model(NamedTuple):
    """``weights`` of the n-grams are their vectors times the softmax's weights for toxic."""

    weights: np.ndarray
    bias: float


def subwords(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of each word, and where each word's begin.

    An n-gram at an edge of its word differs from the same characters inside; the whole word is one too.
    """
    size = words.ends - words.starts
    inside = ranges(words.starts, size)
    first = (words.data[inside] & 0xC0) != 0x80
    character = np.concatenate((inside[first], [0]))
    count = np.add.reduceat(first.astype(np.int64), np.cumsum(size) - size) if len(size) else size
    start = np.cumsum(count) - count
    hashes = span_hashes(words.data, lower=True)
    found = [words.hashes]
    owner = [np.arange(len(count))]
    for n in LENGTHS:
        grams = np.maximum(count - n + 1, 0)
        at, word = ranges(start, grams), np.repeat(np.arange(len(count)), grams)
        last = at + n == (start + count)[word]
        edge = last.astype(np.uint64) * np.uint64(2) + (at == start[word]).astype(np.uint64)
        end = np.where(last, words.ends[word], character[np.minimum(at + n, len(character) - 1)])
        found.append(hashes(character[at], end) + edge * np.uint64(0x9E3779B97F4A7C15))
        owner.append(word)
    buckets, word = np.concatenate(found) >> np.uint64(64 - BUCKETS.bit_length() + 1), np.concatenate(owner)
    order = np.argsort(word, kind="stable")
    return buckets[order].astype(np.int64), np.concatenate(([0], np.cumsum(np.bincount(word, minlength=len(count)))))


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each passage of about equal length, and the first passage of each text."""
    count = np.diff(words.offsets)
    parts = np.maximum(1, (count + PASSAGE // 2) // PASSAGE)
    text = np.repeat(np.arange(len(count)), parts)
    offsets = np.concatenate(([0], np.cumsum(parts)))
    part = np.arange(len(text)) - offsets[text]
    return words.offsets[text] + part * count[text] // parts[text], offsets


def _entries(texts: pa.Array) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Text, passage, bucket and share of every n-gram of some texts, and the passages of each text."""
    words = split_words(texts, lower=True)
    first, of_text = passages(words)
    parts = np.diff(of_text)
    if not len(words.hashes):
        none = np.zeros(0, np.int64)
        return (none, none, none, np.zeros(0)), parts
    grams, of_word = subwords(words)
    size = np.concatenate((first[1:], [len(words.hashes)])) - first
    passage = np.repeat(np.arange(len(first)), size)
    count = np.diff(of_word)
    share = np.repeat(1 / (count * size[passage]), count)
    passage = np.repeat(passage, count)
    return (np.repeat(np.arange(len(texts)), parts)[passage], passage, grams, share), parts


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 60, rate: float = 0.3, decay: float = 1e-5, seed: int = 1) -> Model:
    """Train n-gram vectors and softmax together, each document by its passage that looks worst so far."""
    if len(set(toxic.tolist())) < 2:
        share = float(np.mean(toxic)) if len(toxic) else 0.5
        return Model(np.zeros(BUCKETS, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    documents, of_toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for start in range(0, len(texts), PART):
        text, _, gram, _ = _entries(texts.slice(start, PART))[0]
        pairs = np.unique(text * BUCKETS + gram)
        documents += np.bincount(pairs % BUCKETS, minlength=BUCKETS)
        of_toxic += np.bincount(pairs % BUCKETS, toxic[start + pairs // BUCKETS], minlength=BUCKETS)
    odds = np.log((of_toxic + 1) / (toxic.sum() + 2)) - np.log((documents - of_toxic + 1) / ((~toxic).sum() + 2))
    # Most n-grams are as common in either kind of document, and rare ones teach nothing about others.
    telling = (documents >= SEEN) & (np.abs(odds) >= TELLING)
    passage, gram, share, counts = [], [], [], []
    for start in range(0, len(texts), PART):
        (_, own, grams, shares), parts = _entries(texts.slice(start, PART))
        kept = telling[grams]
        key, at = np.unique(own[kept] * BUCKETS + grams[kept], return_inverse=True)
        passage.append((key // BUCKETS + sum(map(np.sum, counts))).astype(np.int32))
        gram.append((key % BUCKETS).astype(np.int32))
        share.append(np.bincount(at, shares[kept], minlength=len(key)).astype(np.float32))
        counts.append(parts)
    passage, gram, share = map(np.concatenate, (passage, gram, share))
    if not len(gram):
        return Model(np.zeros(BUCKETS, np.float32), 0.0)
    of_text = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
    used, gram = np.unique(gram, return_inverse=True)
    by_gram = np.argsort(gram, kind="stable")
    gram_starts = np.searchsorted(gram[by_gram], np.arange(len(used)))

    chance = np.random.default_rng(seed)
    vectors = chance.normal(0, 0.1, (len(used), WIDTH)).astype(np.float32)
    softmax = chance.normal(0, 0.1, WIDTH).astype(np.float32)
    # The first direction starts as the log odds of the documents that have an n-gram.
    vectors[:, 0], softmax[0] = 0.2 * odds[used], 1.0
    speed = [np.zeros_like(vectors), np.zeros_like(softmax)]
    bias = bias_speed = 0.0
    balance = np.where(toxic, 0.35 / max(1, toxic.sum()), 0.65 / max(1, (~toxic).sum()))
    text = np.repeat(np.arange(len(texts)), np.diff(of_text))
    for _ in range(steps):
        logits = np.bincount(passage, share * (vectors @ softmax)[gram], minlength=of_text[-1]) * SCALE + bias
        worst = np.lexsort((logits, text))[of_text[1:] - 1]
        error = np.zeros(of_text[-1])
        error[worst] = (1 / (1 + np.exp(-logits[worst])) - toxic) * balance
        pull = np.add.reduceat((error[passage] * share)[by_gram], gram_starts) * SCALE
        speed[0] = 0.9 * speed[0] - rate * (np.outer(pull, softmax) + decay * vectors)
        speed[1] = 0.9 * speed[1] - rate * (pull @ vectors + decay * softmax)
        bias_speed = 0.9 * bias_speed - rate * error.sum()
        vectors, softmax, bias = vectors + speed[0], softmax + speed[1], bias + bias_speed
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = vectors @ softmax * SCALE
    return Model(weights, float(bias))


def score(model: Model, texts: pa.Array) -> np.ndarray:
    """How likely each text is toxic, from 0 to 1; a text without words has the score of the bias."""
    words = split_words(texts, lower=True)
    first, of_text = passages(words)
    total = np.zeros(len(words.hashes) + 1)
    if len(words.hashes):
        grams, of_word = subwords(words)
        np.cumsum(np.add.reduceat(model.weights[grams], of_word[:-1]) / np.diff(of_word), out=total[1:])
    ends = np.concatenate((first[1:], [len(words.hashes)]))
    logits = (total[ends] - total[first]) / np.maximum(ends - first, 1) + model.bias
    return 1 / (1 + np.exp(-np.maximum.reduceat(logits, of_text[:-1])))


def _score(broadcast, text: str, into: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text, 1 << 18):
            found = score(broadcast.value, batch.column(text))
            result = pa.StructArray.from_arrays([pa.array(found), pa.array((found >= 0.5).astype(np.int32))], fields=list(schema.field(into).type))
            yield pa.RecordBatch.from_arrays([result if x.name == into else batch.column(x.name) for x in schema], schema=schema)

    return run


def score_toxicity(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
                   into: str = "toxicity", sample: int = SAMPLE) -> DataFrame:
    """Documents with a struct column ``into``: ``score``, from 0 to 1, and ``predicted``, 1 from 0.5 on.

    ``labels`` has ``id`` and ``label`` (1 for toxic, 0 for not) of the documents to learn from.  Up to
    ``sample`` of each label are used, chosen by a hash of the id; all documents are scored.

    A null text is scored like an empty one.  Rows without an id or a label teach nothing.  Without labels
    every score is one half; with labels of one kind it is close to that label.  A column that is already
    called ``into`` is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark, documents = documents.sparkSession, documents.drop(into)
    known = labels.select(F.col(id).alias("id"), F.col(label).alias("label")).where("label in (0, 1)")
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(sample) for k in (0, 1)]
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    learned = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").orderBy("id", "text").limit(4 * sample).toArrow()
    column = pa.array([x or "" for x in learned["text"].to_pylist()], pa.string())
    model = spark.sparkContext.broadcast(train(column, learned["label"].to_numpy() == 1))
    schema = T.StructType([*documents.schema.fields, T.StructField(into, TOXICITY)])
    return documents.mapInArrow(_score(model, text, into, to_arrow_schema(schema)), schema)
