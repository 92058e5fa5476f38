"""Find collocations: phrases whose words stand together far more often than apart.

Phrases of one to five words are counted level by level. A phrase can only be frequent if both
phrases it has without its first or its last word are, so each pass over the texts counts the
phrases that a filter of the level before lets through; the filter has a fixed size and may let
too much through, never too little. The frequent phrases then form two streams, one in the order
of their first parts and one in the order of their last parts. Each is merge-joined with the
counts in the same order, which gives the counts of both parts of every cut, and tells which
phrases are no more than a piece of a longer one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..runtime import cut_lineage, ship_package
from .words import (
    Words,
    expand_ranges,
    find_words,
    lower_ascii,
    mixed,
    ngram_hashes,
    text_slices,
    word_hashes,
)

LONGEST = 5
#: Occurrences from which a phrase is frequent.
LEAST_COUNT = 100
#: A phrase is dropped if a longer one has at least this percentage of its occurrences.
COVERED_PERCENT = 100
#: Phrases reported per language.
REPORTED = 2000
NO_LANGUAGE = "und"

#: A filter of frequent phrases has at most 2**27 bits, 16 MB, however many phrases there are.
_FILTER_BITS = 27
_SLICE_BYTES = 4 << 20
#: Phrases that a task remembers to have spelled.
_REMEMBERED = 1_000_000

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b".,;:!?")] = True


def piece_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, Words, np.ndarray]:
    """Lower-cased bytes, their words, and a number per word that grows where a new piece starts."""
    data = np.where(_PUNCTUATION[data], np.uint8(0x0A), lower_ascii(data))
    words = find_words(data, bounds)
    breaks = np.cumsum((data >= 0x0A) & (data <= 0x0D), dtype=np.int32)
    return data, words, breaks[words.starts] + words.row_of_word() if len(words.starts) else words.starts


def phrase_texts(data: np.ndarray, words: Words, first: np.ndarray, size: int) -> pa.Array:
    """The ``size`` words from each of ``first`` on, joined by one space."""
    chosen = (first[:, None] + np.arange(size)).ravel()
    lengths = words.ends[chosen] - words.starts[chosen]
    spaced = lengths + (np.arange(len(chosen)) % size != size - 1)
    begins = np.cumsum(spaced) - spaced
    out = np.full(int(spaced.sum()), 32, dtype=np.uint8)
    out[expand_ranges(begins, lengths)] = data[expand_ranges(words.starts[chosen], lengths)]
    offsets = np.append(begins[::size], len(out)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


class Places(NamedTuple):
    """The phrases of one size in a slice of texts: where each starts, its code, and its text's language."""

    first: np.ndarray
    codes: np.ndarray
    data: np.ndarray
    words: Words
    langs: np.ndarray


def find_phrases(batch: pa.RecordBatch, sizes: Iterable[int], shorter: np.ndarray | None = None) -> Iterator[tuple[int, Places]]:
    """Each phrase of ``sizes`` words in a batch of ``text`` and ``lang``.

    With ``shorter``, a filter of the frequent phrases one word shorter, phrases that cannot be
    frequent are left out. A code is a hash of 64 bits, and stands for a phrase of one language.
    """
    langs = batch.column(1).dictionary_encode()
    salts = word_hashes(*_whole_words(langs.dictionary))
    lang = langs.indices.to_numpy(zero_copy_only=False)
    for part in text_slices(batch.column(0), _SLICE_BYTES):
        data, words, piece = piece_words(part.data, part.bounds)
        hashes = word_hashes(data, words)
        langs_here = lang[part.first + words.row_of_word()]
        salt = salts[langs_here]
        for size in sizes:
            places = max(len(hashes) - size + 1, 0)
            inside = piece[:places] == piece[size - 1 :]
            if shorter is not None:
                known = in_filter(shorter, mixed(ngram_hashes(hashes, size - 1) ^ salt[: len(hashes) - size + 2]))
                inside &= known[: places] & known[1 : places + 1]
            first = np.flatnonzero(inside)
            yield size, Places(first, mixed(ngram_hashes(hashes, size)[first] ^ salt[first]), data, words, langs_here)


def count_phrases(docs: DataFrame, size: int, shorter: np.ndarray | None, least: int) -> DataFrame:
    """``code`` and ``n`` (occurrences) of the phrases of ``size`` words found at least ``least`` times."""
    shared = docs.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in find_phrases(batch, [size], shared.value):
                codes, n = np.unique(found.codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], names=["code", "n"])

    return docs.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def spell_phrases(docs: DataFrame, frequent: list[np.ndarray]) -> DataFrame:
    """``lang``, ``phrase`` and ``code`` of all phrases that the filters let through, and few others.

    Rows without a phrase hold in ``n`` the number of words of a language in a part of the texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            names = batch.column(1).dictionary_encode().dictionary
            for size, found in find_phrases(batch, range(1, LONGEST + 1)):
                if size == 1:
                    n = np.bincount(found.langs, minlength=len(names))
                    yield _spelled(names, pa.nulls(len(n), pa.string()), pa.nulls(len(n), pa.int64()), n)
                codes, at = np.unique(found.codes, return_index=True)
                new = in_filter(shared.value[size - 1], codes)
                new[new] = ~np.isin(codes[new], seen)
                codes, first = codes[new], found.first[at[new]]
                seen = np.concatenate([seen, codes])[-_REMEMBERED:]
                yield _spelled(names.take(pa.array(found.langs[first])), phrase_texts(found.data, found.words, first, size),
                               pa.array(codes.view(np.int64)), np.zeros(len(first), np.int64))

    return docs.mapInArrow(spell, "lang string, phrase string, code long, n long")


def _spelled(langs: pa.Array, phrases: pa.Array, codes: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([langs, phrases, codes, pa.array(n)], names=["lang", "phrase", "code", "n"])


def _whole_words(names: pa.Array) -> tuple[np.ndarray, Words]:
    """Every string as one word, whatever it holds."""
    texts = [n.encode() for n in names.to_pylist()]
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    starts = ends - np.array([len(t) for t in texts], dtype=np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), Words(starts, ends, np.arange(len(texts) + 1))


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """Bits in which the code of every phrase has its own, or shares it once the filter is full size."""
    size = min(_FILTER_BITS, max(10, (64 * phrases.count()).bit_length()))
    slot = F.shiftrightunsigned("code", 64 - size)
    cells = phrases.groupBy(F.shiftright(slot, 5).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {64 - size}) & 31 as int))")).alias("bits")
    ).toArrow()
    out = np.zeros(1 << (size - 5), dtype=np.uint32)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.uint32)
    return out


def in_filter(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slot = codes >> np.uint64(65 - (32 * len(bits)).bit_length())
    return (bits[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases found ``least`` times or more (``lang``, ``phrase``, ``size``, ``n``), and the words of each language."""
    ship_package(docs.sparkSession)
    docs = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    filters: list[np.ndarray] = []
    counts = None
    for size in range(1, LONGEST + 1):
        level = cut_lineage(count_phrases(docs, size, filters[-1] if filters else None, least))
        filters.append(phrase_filter(level))
        level = level.withColumn("size", F.lit(size))
        counts = level if counts is None else counts.unionByName(level)
    spelled = cut_lineage(spell_phrases(docs, filters))
    totals = spelled.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("words"))
    names = spelled.where("phrase is not null").select("lang", "phrase", "code").distinct()
    return cut_lineage(counts.join(names, "code").select("lang", "phrase", "size", "n")), totals


def collocations(docs: DataFrame, least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Every phrase of two to five words that is frequent and no mere piece of a longer one.

    ``docs`` has ``text`` and ``lang``; null texts are empty, null languages are ``und``, and repeated
    rows count as often as they stand there. A phrase (``a`` occurrences) is cut where its parts, with ``l``
    and ``r`` occurrences among the ``n`` words of its language, explain it best: ``score`` is the
    least ``floor(1000 a n / (l r))`` of all cuts, at the earliest cut if several have it.
    """
    counts, totals = frequent_phrases(docs, least)
    words = F.split("phrase", " ")
    cuts = counts.where("size > 1").select(
        "lang", "phrase", "size", F.col("n").alias("a"), words.alias("w"),
        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"),
    ).select("lang", "phrase", "size", "a", "k",
             F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("first_part"),
             F.array_join(F.slice("w", F.col("k") + 1, F.col("size")), " ").alias("last_part"))
    by_first = counts.select("lang", F.col("phrase").alias("first_part"), F.col("n").alias("l"))
    by_last = counts.select("lang", F.col("phrase").alias("last_part"), F.col("n").alias("r"))
    parts = cuts.join(by_first.hint("merge"), ["lang", "first_part"]).join(by_last.hint("merge"), ["lang", "last_part"])
    parts = cut_lineage(parts)

    share = F.col("a") * 100
    pieces = parts.where((F.col("k") == F.col("size") - 1) & (share >= covered_percent * F.col("l"))).select(
        "lang", F.col("first_part").alias("phrase")
    ).unionByName(parts.where((F.col("k") == 1) & (share >= covered_percent * F.col("r"))).select(
        "lang", F.col("last_part").alias("phrase")
    ))
    # Decimals, as the products may pass 64 bits.
    score = F.expr("cast(1000 * a as decimal(20, 0)) * cast(n as decimal(18, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = parts.join(totals.withColumnRenamed("words", "n"), "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    return best.join(pieces, ["lang", "phrase"], "left_anti").select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def top_collocations(spark: SparkSession, tables_dir: str, least: int = LEAST_COUNT) -> DataFrame:
    """The highest-scoring phrases of each language in ``documents``."""
    found = collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"), least)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= REPORTED)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
