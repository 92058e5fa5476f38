"""Choose documents that read like a target text, by importance resampling.

Two generative models of hashed n-grams are compared: one of the raw corpus, counted over all its
documents, and one of the target, the labelled documents of good quality that are not toxic.
N-grams are the words themselves and the last three bytes of words, which tell markup, shouting
and symbol noise. A passage's log weight is the sum of its n-grams' log ratios, and a document's is
that of its worst passage, so a long clean text does not outvote a toxic part. Documents are
drawn without replacement by the Gumbel top-k rule: each weight gets random noise, and the k
highest stay, where k is the number of documents whose weight reaches ``LEAST_WEIGHT``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import cut_lineage, ship_package
from .ordering import hash_sample, with_positions
from .words import find_words, mixed, text_slices, word_hashes

#: Hash slots of each of the two kinds of n-gram, as a power of two.
SLOT_BITS = 18
#: About so many labelled documents at most, drawn by hash, fit the target model.
LABELLED_ROWS = 100_000
#: Added to counts, so that an n-gram without evidence has ratio 1. Long texts have many rare words:
#: with less, those seen only once or twice would decide their worst passage.
PRIOR = 1.0
#: Words of a passage; a shorter text is one passage.
PASSAGE_WORDS = 100
#: The target is a part of the raw text, so an n-gram cannot be much likelier there.
MOST_GAIN = 0.05
LEAST_WEIGHT = -1.0
#: Scale of the Gumbel noise: only documents this near the cut can change sides.
NOISE = 0.1


def _slots(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of all n-grams, and the row of each."""
    shift = np.uint64(64 - SLOT_BITS)
    for part in text_slices(texts):
        words = find_words(part.data, part.bounds)
        if not len(words.starts):
            continue
        row = words.row_of_word() + part.first
        data = part.data.astype(np.uint64)
        ending = data[words.ends - 1]
        for back in (2, 3):
            inside = words.ends - words.starts >= back
            ending += np.where(inside, data[np.maximum(words.ends - back, 0)], 0) << np.uint64(8 * (back - 1))
        kinds = [word_hashes(part.data, words) >> shift, (mixed(ending + np.uint64(1)) >> shift) + np.uint64(1 << SLOT_BITS)]
        yield np.concatenate(kinds).astype(np.int64), np.concatenate([row, row])


def ngram_log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of the target's and the raw corpus's rate of each slot.

    Counts over all documents give the raw rates. A slot counts against a document only as far
    as the labelled documents show it too, so a passage that no label covers stays neutral.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min(((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")).alias("_good")
    )
    drawn = hash_sample(known, F.col("doc_id"), LABELLED_ROWS).withColumnRenamed("doc_id", "_labelled")
    marked = docs.join(F.broadcast(drawn), docs["doc_id"] == drawn["_labelled"], "left").select("text", "_good")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, 2 << SLOT_BITS), np.int64)
        for batch in batches:
            good = batch.column(1).fill_null(-1).to_numpy(zero_copy_only=False)
            for slots, rows in _slots(batch.column(0)):
                for i, chosen in enumerate((slots, slots[good[rows] >= 0], slots[good[rows] == 1])):
                    counts[i] += np.bincount(chosen, minlength=2 << SLOT_BITS)
        used = np.flatnonzero(counts[0])
        for at in range(0, len(used), 1 << 16):
            slots = used[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots.astype(np.int32)), *[pa.array(c[slots]) for c in counts]],
                names=["slot", "raw", "labelled", "target"],
            )

    counts = marked.mapInArrow(count, "slot int, raw long, labelled long, target long").groupBy("slot").agg(
        *[F.sum(c).alias(c) for c in ("raw", "labelled", "target")]
    )
    found = counts.toArrow()
    raw, labelled, target = np.zeros((3, 2 << SLOT_BITS))
    slots = found["slot"].to_numpy()
    for array, name in ((raw, "raw"), (labelled, "labelled"), (target, "target")):
        array[slots] = found[name].to_numpy()
    half = slice(0, 1 << SLOT_BITS)  # both kinds have one n-gram per word
    total = max(target[half].sum(), 1.0)
    expected = np.minimum(raw * total / max(raw[half].sum(), 1.0), labelled * total / max(labelled[half].sum(), 1.0))
    return np.minimum(np.log((target + PRIOR) / (expected + PRIOR)), MOST_GAIN).astype(np.float32)


def _worst_passages(weights: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least sum over ``PASSAGE_WORDS`` consecutive words of each text, given where texts start and end."""
    sums = np.concatenate([[0.0], np.cumsum(weights)])
    first, text_end = np.arange(len(weights)), np.repeat(ends, ends - starts)
    passages = sums[np.minimum(first + PASSAGE_WORDS, text_end)] - sums[:-1]
    whole = first + PASSAGE_WORDS <= text_end
    whole[starts] = True
    return np.minimum.reduceat(np.where(whole, passages, np.inf), starts)


def importance_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_weight`` of every document."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worst, words = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for slots, rows in _slots(batch.column(1)):
                rows = rows[: len(rows) // 2]
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                ends = np.append(starts[1:], len(rows))
                ratios = shared.value[slots].reshape(2, -1).sum(axis=0, dtype=np.float64)
                worst[rows[starts]] = _worst_passages(ratios, starts, ends)
                words[rows[starts]] = ends - starts
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(worst)], names=["doc_id", "n_words", "log_weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, log_weight double")


def resample(docs: DataFrame, labels: DataFrame, seed: int = 5) -> DataFrame:
    """The drawn documents: ``doc_id``, ``n_words``, ``log_weight`` and ``key``, the weight with its noise.

    Texts without a word (null, empty, blank) are never drawn. Without labels every other
    document is. Rows that repeat a document share its noise, so ties fall together but at the
    cut itself. An empty table gives an empty result.
    """
    weights = importance_weights(docs, ngram_log_ratios(docs, labels)).where("n_words > 0")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    keyed = cut_lineage(weights.withColumn("key", F.col("log_weight") - NOISE * F.log(-F.log(uniform))))
    wanted = keyed.where(F.col("log_weight") >= LEAST_WEIGHT).count()
    ranked = with_positions(keyed, [F.col("key").desc(), F.col("doc_id")], "_rank")
    return ranked.where(F.col("_rank") < wanted).drop("_rank")


def keep_resampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that importance resampling draws, unchanged."""
    drawn = resample(docs, labels).select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn"]), "left_semi")


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the documents that read like the labelled good ones from all documents."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return resample(docs, labels)
