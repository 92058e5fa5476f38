"""Score texts for toxicity with subword embeddings and a linear softmax.

A word is the bag of its character n-grams, word edges included, so an unseen misspelling or a new
ending shares most vectors with a known word. A passage of a few words is the mean of its n-gram
vectors, and a linear softmax on that mean tells toxic from other passages; vectors and softmax
are trained together. Labels are given for whole texts: training first takes every passage at its
text's word, then only each text's most toxic passage. That passage also gives a text its score,
so an insult counts the same in a short and in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import ship_package
from .ordering import hash_sample
from .words import TextSlice, expand_ranges, find_words, lower_ascii, mixed, text_slices, word_hashes

#: Words of a passage.
PASSAGE = 5
#: Labelled texts that the model is fitted on, at most; drawn by a hash of their id.
TRAINING_TEXTS = 6_000
#: Score from which a text counts as toxic.
TOXIC = 0.3

_SIZES = (3, 4, 5, 6)
_SLOT_BITS = 17
_DIMENSIONS = 8
_SHARPNESS = 5.0
_ANY_PASSAGE_STEPS, _WORST_PASSAGE_STEPS = 40, 110
_DRAWN = 8000
_RATE, _DECAY = 0.05, 1e-5


class Bags(NamedTuple):
    """Texts as passages of words, and every distinct word as its subwords' slots."""

    words: np.ndarray  # hash of each distinct word
    sizes: np.ndarray  # its number of subwords
    slots: np.ndarray  # all subwords, word after word
    places: np.ndarray  # the distinct word at each place of the texts
    passages: np.ndarray  # the place where each passage starts
    rows: np.ndarray  # the text of each passage


def subword_bags(part: TextSlice) -> Bags:
    """Split texts into words of letters and digits, and those into hashed character n-grams."""
    data = lower_ascii(part.data)
    spelling = ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)) | (data >= 128)
    data = np.where(spelling, data, 32).astype(np.uint8)
    words = find_words(data, part.bounds)
    hashes, first, places = np.unique(word_hashes(data, words), return_index=True, return_inverse=True)
    lengths = words.ends[first] - words.starts[first]
    # Distinct words side by side, a space before and after each.
    begins = np.cumsum(lengths + 2) - lengths - 2
    edged = np.full(int((lengths + 2).sum()), 32, dtype=np.uint64)
    edged[expand_ranges(begins + 1, lengths)] = data[expand_ranges(words.starts[first], lengths)]
    slots, owners = [], []
    for size in _SIZES:
        count = np.maximum(lengths + 3 - size, 0)
        at = expand_ranges(begins, count)
        key = np.zeros(len(at), dtype=np.uint64)
        for i in range(size):
            key = key * np.uint64(257) + edged[at + i] + np.uint64(1)
        slots.append((mixed(key) >> np.uint64(64 - _SLOT_BITS)).astype(np.int32))
        owners.append(np.repeat(np.arange(len(hashes)), count))
    owner = np.concatenate(owners)
    row = words.row_of_word()
    passages = np.flatnonzero((np.arange(len(row)) - words.rows[row]) % PASSAGE == 0)
    return Bags(hashes, np.bincount(owner, minlength=len(hashes)),
                np.concatenate(slots)[np.argsort(owner, kind="stable")], places.astype(np.int32), passages, row[passages] + part.first)


def joined(parts: list[Bags]) -> Bags:
    """Several slices as one, with one list of distinct words."""
    words, first, same = np.unique(np.concatenate([p.words for p in parts]), return_index=True, return_inverse=True)
    sizes = np.concatenate([p.sizes for p in parts])
    order = np.argsort(first)
    rank = np.empty(len(order), dtype=np.int32)
    rank[order] = np.arange(len(order))
    kept = np.zeros(len(sizes), dtype=bool)
    kept[first] = True
    slots = np.concatenate([p.slots for p in parts])[np.repeat(kept, sizes)]
    before = np.cumsum([0] + [len(p.words) for p in parts])
    places = np.concatenate([rank[same[n : n + len(p.words)]][p.places] for p, n in zip(parts, before)])
    shifts = np.cumsum([0] + [len(p.places) for p in parts])
    passages = np.concatenate([p.passages + n for p, n in zip(parts, shifts)])
    return Bags(words[order], sizes[kept], slots, places, passages, np.concatenate([p.rows for p in parts]))


def worst_passages(bags: Bags, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts that have words, and of each the passage with the highest mean weight, and that mean."""
    if not len(bags.passages):
        return bags.rows, bags.passages, np.zeros(0)
    starts = np.cumsum(bags.sizes) - bags.sizes
    sums = np.add.reduceat(weights[bags.slots], starts)
    means = np.add.reduceat(sums[bags.places], bags.passages) / np.add.reduceat(bags.sizes[bags.places], bags.passages)
    order = np.lexsort((means, bags.rows))
    last = np.flatnonzero(np.diff(bags.rows, append=-1))
    return bags.rows[last], order[last], means[order[last]]


class Adam:
    """Gradient steps of adaptive size on one array, in place."""

    def __init__(self, values: np.ndarray):
        self.values, self.mean, self.square, self.steps = values, np.zeros_like(values), np.zeros_like(values), 0

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        size = np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-7
        self.values -= (_RATE / (1 - 0.9**self.steps) * self.mean / size).astype(self.values.dtype)


def fit_subwords(bags: Bags, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Train subword vectors and softmax on texts labelled 0 or 1.

    Returns what a text's score needs: how much each subword's vector speaks for toxic over not
    toxic, and the same of the softmax's constants.
    """
    rng = np.random.default_rng(5)
    vectors = Adam(rng.normal(0, 0.1, (1 << _SLOT_BITS, _DIMENSIONS)).astype(np.float32))
    share = toxic.mean()
    softmax = Adam(rng.normal(0, 0.1, (_DIMENSIONS, 2)).astype(np.float32))
    constants = Adam(np.log([1 - share, share]))
    starts = np.cumsum(bags.sizes) - bags.sizes
    ends = np.append(bags.passages[1:], len(bags.places))
    for step in range(_ANY_PASSAGE_STEPS + _WORST_PASSAGE_STEPS):
        if step < _ANY_PASSAGE_STEPS:
            chosen = rng.integers(0, len(bags.passages), _DRAWN)
        elif step % 10 == 0:
            chosen = worst_passages(bags, vectors.values @ (softmax.values[:, 1] - softmax.values[:, 0]))[1]
        count = ends[chosen] - bags.passages[chosen]
        words = bags.places[expand_ranges(bags.passages[chosen], count)]
        passage = np.repeat(np.repeat(np.arange(len(chosen)), count), bags.sizes[words])
        slots = bags.slots[expand_ranges(starts[words], bags.sizes[words])]
        scale = _SHARPNESS / np.bincount(passage, minlength=len(chosen))
        logits = np.stack([np.bincount(passage, column[slots], len(chosen)) for column in (vectors.values @ softmax.values).T])
        logits = logits * scale + constants.values[:, None]
        chance = np.exp(logits - np.logaddexp(*logits))
        error = (chance - np.stack([1 - toxic[bags.rows[chosen]], toxic[bags.rows[chosen]]])) / len(chosen)
        pull = np.stack([np.bincount(slots, (e * scale)[passage], 1 << _SLOT_BITS) for e in error], axis=1)
        for_softmax = vectors.values.T @ pull
        vectors.step(pull @ softmax.values.T + _DECAY * vectors.values)
        softmax.step(for_softmax)
        constants.step(error.sum(axis=1))
    weights = vectors.values @ (softmax.values[:, 1] - softmax.values[:, 0])
    return (weights * _SHARPNESS).astype(np.float32), float(constants.values[1] - constants.values[0])


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit the model on ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    At most about ``TRAINING_TEXTS`` labelled texts are read; null labels and null texts are left
    out. Without both labels among them no subword counts, and every text gets the share of toxic
    labels, or 0 without any.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.join(docs.where("text is not null").select("doc_id"), "doc_id", "left_semi")
    drawn = F.broadcast(hash_sample(known, F.col("doc_id"), TRAINING_TEXTS))
    table = docs.select("doc_id", "text").join(drawn, "doc_id").where("text is not null").toArrow().sort_by("doc_id")
    toxic, texts = table["toxic"].to_numpy().astype(float), table["text"]
    del table
    parts: list[Bags] = []
    for part in text_slices(texts):
        parts.append(subword_bags(part))
        if len(parts) == 8:  # slices repeat each other's words
            parts = [joined(parts)]
    bags = joined(parts) if parts else None
    if bags is None or not len(bags.passages) or not 0 < toxic.mean() < 1:
        share = toxic.mean() if len(toxic) else 0.0
        with np.errstate(divide="ignore"):
            return np.zeros(1 << _SLOT_BITS, np.float32), float(np.log(share) - np.log(1 - share))
    return fit_subwords(bags, toxic)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], keep: dict[str, Column]) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC`` on, else 0) of every row, beside the columns in ``keep``.

    The score is that of a text's worst passage, however long the text. One without a word, or a
    null one, gets the score of a passage about which nothing is known.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(*[c.alias(n) for n, c in keep.items()], F.col("text").alias("_text"))
    out = rows.drop("_text").schema.add("score", "double").add("predicted", "integer")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, constant = shared.value
        for batch in batches:
            logits = np.full(batch.num_rows, constant)
            for part in text_slices(batch.column(batch.num_columns - 1)):
                rows, _, means = worst_passages(subword_bags(part), weights)
                logits[rows] += means
            chance = np.exp(-np.logaddexp(0, -logits))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(chance), pa.array((chance >= TOXIC).astype(np.int32))],
                names=[*batch.schema.names[:-1], "score", "predicted"],
            )

    return rows.mapInArrow(score, out)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; a quarter of them, by id, is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity_model(docs.where(~held_out), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out})
