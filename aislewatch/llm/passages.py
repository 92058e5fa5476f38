"""Remove passages that an earlier document already has, with automata of repeated phrases.

A passage repeats if 50 consecutive words of it also stand in a document with a smaller id. Every
such window of words is found exactly, in four steps that each move little data:

1. Of the 25-word phrases in a window, the one with the smallest hash is the window's anchor. Equal
   windows have equal anchors, so only windows whose anchor recurs in another document can repeat.
2. Those windows are grouped by hash: this confirms which recur, and tells the first document of
   each. Neighbouring windows that always follow one another are joined to one phrase, as long as
   every occurrence in the corpus allows.
3. Documents are dealt into shards. A shard gets the phrases whose anchor it has, and compiles
   them to an Aho-Corasick automaton over words.
4. The shard's documents stream through the automaton, which finds every occurrence. Words of a
   phrase whose first document is an earlier one are removed.

Words count as equal if their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..runtime import cut_lineage, ship_package
from .words import find_words, ngram_hashes, text_slices, word_hashes

WINDOW = 50
ANCHOR = 25
#: Documents that share an automaton.
SHARD_DOCUMENTS = 500
#: Phrase words per automaton; a shard with more compiles several.
AUTOMATON_WORDS = 1_000_000


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_anchors(hashes: np.ndarray) -> np.ndarray:
    """The anchor of the window that starts at each word, over consecutive words."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.uint64)
    return _sliding_minimum(ngram_hashes(hashes, ANCHOR), WINDOW - ANCHOR + 1)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _document_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct anchors."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for part in text_slices(batch.column(1)):
            words = find_words(part.data, part.bounds)
            hashes = word_hashes(part.data, words)
            if len(hashes) < WINDOW:
                continue
            rows = words.row_of_word()
            at = np.flatnonzero(rows[: len(rows) - WINDOW + 1] == rows[WINDOW - 1 :])
            anchors, row = window_anchors(hashes)[at], rows[at]
            # Neighbouring windows mostly share their anchor.
            new = np.ones(len(at), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
            yield pa.RecordBatch.from_arrays([_signed(anchors[new]), pa.array(ids[part.first + row[new]])], names=["anchor", "doc_id"])


def _hashes_by_row(texts: pa.ChunkedArray) -> list[np.ndarray]:
    """The word hashes of each text."""
    out: list[np.ndarray] = []
    for part in text_slices(texts):
        words = find_words(part.data, part.bounds)
        out += np.split(word_hashes(part.data, words), words.rows[1:-1])
    return out


def _with_own_rows(docs: pa.Table, others: pa.Table, key: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each document that has rows in ``others``: its id, its word hashes, and which rows those are."""
    keys = others[key].to_numpy()
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    for doc_id, hashes in zip(docs["doc_id"].to_pylist(), _hashes_by_row(docs["text"])):
        if doc_id is not None:
            own = order[np.searchsorted(keys, doc_id) : np.searchsorted(keys, doc_id, side="right")]
            if len(own):
                yield doc_id, hashes, own


def _few_rows_per_window(windows: np.ndarray, ids: np.ndarray, places: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which occurrences to keep, at most three of a window, and how many each stands for.

    These are a window's first one, one of its last document, and one that another word follows than the first.
    """
    order = np.lexsort((places, ids, windows))
    if not len(order):
        return order, order
    new = np.r_[True, np.diff(windows[order]) != 0]
    starts = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    times = np.zeros(len(order), np.int64)
    times[starts] = np.bincount(group)
    other = np.flatnonzero(after[order] != after[order][starts][group])
    other = other[np.unique(group[other], return_index=True)[1]]
    keep = np.unique(np.concatenate([starts, np.append(starts[1:], len(order)) - 1, other]))
    return order[keep], times[keep]


def _candidate_windows(docs: pa.Table, anchors: pa.Table) -> pa.Table:
    """Windows with a recurring anchor, and the word just after them; see :func:`_few_rows_per_window`."""
    recurring = anchors["anchor"].to_numpy().view(np.uint64)
    none = np.zeros(0, np.uint64)
    windows, ids, places, after = [none], [none.view(np.int64)], [none.view(np.int64)], [none]
    for doc_id, hashes, own in _with_own_rows(docs, anchors, "doc_id"):
        at = np.flatnonzero(np.isin(window_anchors(hashes), recurring[own]))
        windows.append(ngram_hashes(hashes, WINDOW)[at])
        ids.append(np.full(len(at), doc_id, np.int64))
        places.append(at)
        # A text's end counts as a word of its own, which no real word's hash equals.
        after.append(np.append(hashes, np.uint64(0))[at + WINDOW])
    columns = [np.concatenate(c) for c in (windows, ids, places, after)]
    keep, times = _few_rows_per_window(*columns)
    window, doc_id, at, follower = (c[keep] for c in columns)
    return pa.table(
        {
            "window": _signed(window), "doc_id": pa.array(doc_id), "at": pa.array(at.astype(np.int32)),
            "after": _signed(follower), "times": pa.array(times),
        }
    )


def _phrases(docs: pa.Table, runs: pa.Table) -> pa.Table:
    """The words of each phrase, from the first document that has it."""
    first, last = runs["first"].to_numpy(), runs["last"].to_numpy()
    anchors, owners, words = [np.zeros(0, np.uint64)], [], []
    for doc_id, hashes, own in _with_own_rows(docs, runs, "owner"):
        # Rows may share an id; a run that is none of this text's is another's.
        own = own[last[own] + WINDOW <= len(hashes)]
        anchors.append(window_anchors(hashes)[first[own]])
        owners += [doc_id] * len(own)
        words += [hashes[first[k] : last[k] + WINDOW].tobytes() for k in own]
    return pa.table(
        {"anchor": _signed(np.concatenate(anchors)), "owner": pa.array(owners, pa.int64()), "words": pa.array(words, pa.binary())}
    )


def _shard(doc_id: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(shards))


def repeated_phrases(docs: DataFrame, anchors: DataFrame, shards: int) -> DataFrame:
    """Phrases of 50 words and more that several documents have: ``anchor``, ``owner`` (the first of
    them) and ``words`` (their hashes). ``anchors`` holds the recurring anchors of each document.

    Both tables have a ``shard``, one of ``shards`` by ``doc_id``. Every step groups the documents by it, so that
    their texts are shuffled once.
    """
    windows = docs.groupBy("shard").cogroup(anchors.groupBy("shard")).applyInArrow(
        _candidate_windows, "window long, doc_id long, at int, after long, times long"
    )
    # Most windows have one row in a shard, which is smaller than a partial aggregate of it.
    confirmed = (
        windows.repartition("window")
        .groupBy("window")
        .agg(
            F.min(F.struct("doc_id", "at")).alias("first"),
            F.max("doc_id").alias("last_doc"),
            F.sum("times").alias("times"),
            (F.min("after") == F.max("after")).alias("one_after"),
        )
        .where("first.doc_id < last_doc")
        .select(F.col("first.doc_id").alias("owner"), F.col("first.at").alias("at"), "times", "one_after")
    )
    along = Window.partitionBy("owner").orderBy("at")
    # If one word follows a window everywhere, and the next window is no more frequent, they always go together.
    follows = (F.lag("at").over(along) == F.col("at") - 1) & F.lag("one_after").over(along) & (F.lag("times").over(along) == F.col("times"))
    runs = (
        confirmed.withColumn("starts", (~F.coalesce(follows, F.lit(False))).cast("int"))
        .withColumn("run", F.sum("starts").over(along))
        .groupBy("owner", "run")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .select("owner", "first", "last")
    )
    return docs.groupBy("shard").cogroup(runs.withColumn("shard", _shard("owner", shards)).groupBy("shard")).applyInArrow(
        _phrases, "anchor long, owner long, words binary"
    )


def _symbols(hashes: np.ndarray, vocabulary: np.ndarray) -> str:
    """One character per word; words outside the vocabulary share one."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    codes = np.where(vocabulary[at] == hashes, at + 2, 1).astype(np.uint32)
    codes[codes >= 0xD800] += 0x800  # surrogates are no characters
    return codes.tobytes().decode("utf-32-le")


def _remove_repeats(docs: pa.Table, phrases: pa.Table) -> pa.Table:
    """Stream a shard's documents through the automata of its phrases."""
    import ahocorasick

    ids, texts = docs["doc_id"].to_pylist(), docs["text"].to_pylist()
    owners = phrases["owner"].to_numpy()
    words = [np.frombuffer(w, np.uint64) for w in phrases["words"].to_pylist()]
    hashes = _hashes_by_row(docs["text"])
    covered = [np.zeros(len(h) + 1, np.int32) for h in hashes]
    group = np.cumsum([len(w) for w in words]) // AUTOMATON_WORDS if words else np.zeros(0, int)
    for g in np.unique(group):
        chosen = np.flatnonzero(group == g)
        vocabulary = np.unique(np.concatenate([words[k] for k in chosen]))
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for k in chosen:
            automaton.add_word(_symbols(words[k], vocabulary), int(k))
        automaton.make_automaton()
        for doc_id, own, marks in zip(ids, hashes, covered):
            if len(own) >= WINDOW and doc_id is not None:
                for end, k in automaton.iter(_symbols(own, vocabulary)):
                    if owners[k] < doc_id:
                        marks[end + 1 - len(words[k])] += 1
                        marks[end + 1] -= 1
    kept, removed = [], []
    for text, marks in zip(texts, covered):
        keep = np.cumsum(marks[:-1]) == 0
        own = (text or "").encode().split()
        removed.append(int(len(keep) - keep.sum()))
        kept.append(b" ".join(compress(own, keep.tolist()) if removed[-1] else own).decode())
    return pa.table(
        {
            "doc_id": docs["doc_id"], "n_words": pa.array([len(h) for h in hashes], pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.string()),
        }
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, and ``text``, the kept words joined by one space.

    Windows are judged on the input, not on what is left of earlier documents. Texts that are null
    or under 50 words lose nothing; null gives an empty text. Rows that share a ``doc_id`` do not
    take from each other, and rows without an id neither give nor lose any. An empty table gives an
    empty result.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    every = cut_lineage(docs.where("doc_id is not null").mapInArrow(_document_anchors, "anchor long, doc_id long"))
    recurring = every.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    anchors = cut_lineage(every.join(recurring, "anchor").distinct())
    shards = max(docs.count() // SHARD_DOCUMENTS, 1)
    docs, anchors = (df.withColumn("shard", _shard("doc_id", shards)) for df in (docs, anchors))
    # A phrase is sought where a later document than its owner has its anchor.
    wanted = anchors.groupBy("anchor", "shard").agg(F.max("doc_id").alias("last_doc"))
    phrases = repeated_phrases(docs, anchors, shards).join(wanted, "anchor").where("owner < last_doc").select("shard", "owner", "words")
    return docs.groupBy("shard").cogroup(phrases.groupBy("shard")).applyInArrow(
        _remove_repeats, "doc_id long, n_words long, n_removed long, text string"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all documents, and digest what is kept."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
