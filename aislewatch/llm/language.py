"""Identify a text's language with error-correcting output codes.

Each language has a codeword of bits, all pairs of words differing in many places. For every bit
a binary n-gram classifier tells the languages with a 1 there from those with a 0: its weights are
log ratios of smoothed rates of hashed letter trigrams, counted over all training documents. A
text's bits are decoded together: every codeword is charged a logistic loss for each bit, by the
classifier's confidence, and the cheapest wins. A narrow win is marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import ship_package
from .words import text_slices

SLOT_BITS = 15
#: Score below which the second-best language is nearly as good.
AMBIGUOUS = 0.75
UNKNOWN = "und"
_SMOOTHING = 0.5
_MOST_LANGUAGES = 1000


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language. Up to seven: all ways to split them in two; beyond: random
    words long enough to differ in about half their bits."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 7:
        splits = np.arange(1, 1 << (languages - 1))
        bits = np.stack([(splits >> i) & 1 for i in range(languages - 1)] + [np.zeros_like(splits)])
        return 2.0 * bits - 1
    length = int(15 * np.ceil(np.log2(languages)))
    return np.random.default_rng(7).choice([-1.0, 1.0], (languages, length))


def _trigrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slots of the byte trigrams of letters and spaces, in lower case, and the row of each."""
    for part in text_slices(texts):
        data = part.data
        if len(data) < 3:
            continue
        upper = (data >= 65) & (data <= 90)
        letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
        plain = np.where(letter, data | (upper.astype(np.uint8) << 5), 32).astype(np.uint32)
        key = (plain[:-2] << 16) | (plain[1:-1] << 8) | plain[2:]
        row = np.repeat(np.arange(part.rows), np.diff(part.bounds))
        used = (letter[:-2] | letter[1:-1] | letter[2:]) & (row[:-2] == row[2:])
        slots = (key * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)
        yield part.first, part.rows, slots[used].astype(np.int64), row[:-2][used]


def bit_classifiers(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (``text``, ``lang``) in order, and per slot the weight for every bit."""
    spark = docs.sparkSession
    ship_package(spark)
    known = docs.where("lang is not null and text is not null")
    found = known.select("lang").distinct().limit(_MOST_LANGUAGES + 1).collect()
    if len(found) > _MOST_LANGUAGES:
        raise ValueError(f"more than {_MOST_LANGUAGES} languages")
    languages = sorted(r[0] for r in found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << SLOT_BITS), np.int64)
        for batch in batches:
            number = pc.index_in(batch.column(1), pa.array(languages, pa.string())).to_numpy(zero_copy_only=False)
            for first, _, slots, rows in _trigrams(batch.column(0)):
                cells = number[first + rows].astype(np.int64) * (1 << SLOT_BITS) + slots
                counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
        for i, row in enumerate(counts):
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), i, np.int32)), pa.array(used.astype(np.int32)), pa.array(row[used])],
                names=["lang", "slot", "n"],
            )

    counted = known.select("text", "lang").mapInArrow(count, "lang int, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    rates = np.full((len(languages), 1 << SLOT_BITS), _SMOOTHING)
    rates[table["lang"].to_numpy(), table["slot"].to_numpy()] += table["n"].to_numpy()
    rates /= rates.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = []
    for bit in code.T if len(languages) > 1 else []:
        weights.append(np.log(rates[bit > 0].mean(axis=0) / rates[bit < 0].mean(axis=0)))
    return languages, np.array(weights, np.float32).reshape(len(weights), 1 << SLOT_BITS)


def predict_language(docs: DataFrame, languages: list[str], weights: np.ndarray, keep: dict[str, Column]) -> DataFrame:
    """``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every row, beside the columns in ``keep``.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if no
    language was learned.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(weights)
    code = codewords(len(languages))
    rows = docs.select(*[c.alias(n) for n, c in keep.items()], F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("_text"))
    out = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            margins = np.zeros((batch.num_rows, len(shared.value)))
            seen = np.zeros(batch.num_rows)
            for first, size, slots, row in _trigrams(texts):
                at = slice(first, first + size)
                seen[at] += np.bincount(row, minlength=size)
                for b, weight in enumerate(shared.value):
                    margins[at, b] += np.bincount(row, weight[slots], size)
            # Neighbouring trigrams repeat each other's evidence, so confidence grows with the root of their number.
            confidence = margins / np.sqrt(np.maximum(seen, 1))[:, None]
            best = np.full(batch.num_rows, len(languages))
            score = np.zeros(batch.num_rows)
            lettered = texts.is_valid().to_numpy(zero_copy_only=False)
            if len(languages):
                if len(languages) > 1:
                    loss = np.stack([np.logaddexp(0, -confidence * word).sum(axis=1) for word in code], axis=1)
                else:
                    loss = np.zeros((batch.num_rows, 1))
                chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
                best = np.where(lettered, loss.argmin(axis=1), best)
                score = np.where(lettered, 1 / chance.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score), pa.array(score < AMBIGUOUS)],
                names=[*batch.schema.names[:-1], "lang_pred", "score", "ambiguous"],
            )

    return rows.mapInArrow(predict, out)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents; a fifth of them, by id, is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    languages, weights = bit_classifiers(docs.where(~held_out).select("text", "lang"))
    return predict_language(docs, languages, weights, {"doc_id": F.col("doc_id"), "held_out": held_out})
