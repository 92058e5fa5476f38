"""Find passages of a benchmark in documents, even if some of their words were changed.

A passage counts as found if a stretch of a document turns into it with few word edits (inserted,
deleted or replaced words), by default one in five. Case and punctuation are ignored.

Windows as long as an item slide over every document. One edit changes few of an item's
three-word phrases and one of its words, so windows with too few benchmark phrases or words are
passed over without a loss. The others are embedded by CGK random walks: a walk copies
the current word at each step and moves on or stays by a random bit of the word, which turns edit
distance into Hamming distance. Words at a few sampled places of a walk form a key (bit-sampling
LSH), and equal keys of a window and an item make a candidate pair. Enough walks and keys are
drawn to reach a recall of ``RECALL`` at the edit limit. Every pair is then checked by exact edit
distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import ship_package
from .ordering import with_positions
from .words import expand_ranges, find_words, mixed, ngram_hashes, text_slices, word_hashes

EDIT_SHARE = 0.2
RECALL = 0.99
WALKS = 6
#: Places sampled for one key.
SAMPLED = 3
#: Share of a walk's places that stay equal at the edit limit, measured on random word sequences.
EQUAL_AT_LIMIT = 0.38
KEYS = int(np.ceil(np.log(1 - RECALL) / np.log(1 - EQUAL_AT_LIMIT**SAMPLED) / WALKS))
#: Benchmark items that one pass over the documents looks for. A larger benchmark takes more passes.
ITEMS_PER_PASS = 20_000
#: Words of the phrases that windows are filtered by; shorter items are not sought.
PHRASE = 3
_CHUNK = 4096

_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


def plain_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without case and ASCII punctuation, and per text the index of its first word."""
    plain = _PLAIN[data]
    if len(plain):
        # Capitals with accents, the second bytes of U+00C0 to U+00DE.
        accented = np.flatnonzero((plain[:-1] == 0xC3) & (plain[1:] >= 0x80) & (plain[1:] <= 0x9E) & (plain[1:] != 0x97)) + 1
        plain[accented] += 0x20
    words = find_words(plain, bounds)
    return word_hashes(plain, words), words.rows


def edits_allowed(length: int) -> int:
    """Edits that an item of so many words may have; short items may have so few that a phrase stays whole."""
    return min(int(EDIT_SHARE * length), max(length - PHRASE, 0) // (PHRASE + 1))


def walk(windows: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """CGK embedding of word sequences, which are padded with 0: twice as many words, one row per step."""
    n = len(windows)
    padded = np.concatenate([windows, np.zeros((n, 1), np.uint64)], axis=1)
    steps = mixed(np.arange(1, 2 * windows.shape[1] + 1, dtype=np.uint64) + np.uint64(seed << 32))
    out = np.zeros((len(steps), n), np.uint64)
    at, row = np.zeros(n, np.int64), np.arange(n)
    for j, step in enumerate(steps):
        out[j] = word = padded[row, at]
        moves = ((word ^ step) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(63)
        at = np.minimum(at + moves.astype(np.int64), lengths)
    return out


def window_keys(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All LSH keys of padded word sequences, one row per key function. Only equal lengths share keys."""
    row = np.arange(len(windows))
    keys = []
    for seed in range(1, WALKS + 1):
        embedded = walk(windows, lengths, seed)
        places = np.random.default_rng(seed).random((KEYS, SAMPLED))
        for k, chosen in enumerate(places):
            key = lengths.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(seed * KEYS + k)
            for place in chosen:
                key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + embedded[(place * 2 * lengths).astype(np.int64), row])
            keys.append(key)
    return np.stack(keys)


def edit_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Levenshtein distances of pairs of word sequences, row by row; pairs are padded alike."""
    n, length = a.shape
    before = np.tile(np.arange(length + 1, dtype=np.int32), (n, 1))
    offset = np.arange(length + 1, dtype=np.int32)
    for i in range(1, length + 1):
        now = np.empty_like(before)
        now[:, 0] = i
        now[:, 1:] = np.minimum(before[:, 1:] + 1, before[:, :-1] + (a[:, i - 1 : i] != b))
        # Insertions run along the row: a running minimum of the values less their column.
        before = np.minimum.accumulate(now - offset, axis=1) + offset
    return before[:, -1]


def _changes(phrases: np.ndarray) -> np.ndarray:
    """Where a phrase differs from the one before. Texts that say one word over and over have few such places."""
    changed = np.ones(len(phrases), bool)
    changed[1:] = phrases[1:] != phrases[:-1]
    return changed


class HashFilter:
    """Tells hashes that surely aren't in a set, by one bit for each value of their first bits."""

    def __init__(self, hashes: list[np.ndarray]):
        values = np.concatenate([np.zeros(0, np.uint64), *hashes])
        self.shift = np.uint64(64 - min(max(20, len(values).bit_length() + 8), 28))
        self.bits = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.bits[values >> self.shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self.bits[hashes >> self.shift]


class ItemIndex:
    """Benchmark items with their keys."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        items = [(number, words) for number, words in items if len(words) >= PHRASE]
        self.phrases = HashFilter([ngram_hashes(words, PHRASE) for _, words in items])
        self.known = HashFilter([words for _, words in items])
        #: For each length, its items' phrases, and how many a near window holds at least.
        self.near: dict[int, tuple[np.ndarray, int]] = {}
        for length in sorted({len(words) for _, words in items}):
            own = [ngram_hashes(words, PHRASE) for _, words in items if len(words) == length]
            least = min(int(_changes(p).sum()) for p in own) - (PHRASE + 1) * edits_allowed(length)
            self.near[length] = np.unique(np.concatenate(own)), max(least, 1)
        self.numbers = np.array([n for n, _ in items], np.int64)
        self.sizes = np.array([len(w) for _, w in items], np.int64)
        self.words = np.zeros((len(items), max(self.sizes, default=1)), np.uint64)
        for own, (_, words) in zip(self.words, items):
            own[: len(words)] = words
        keys = window_keys(self.words, self.sizes)
        self.order = np.argsort(keys, axis=1)
        self.keys = np.take_along_axis(keys, self.order, axis=1)

    def near_windows(self, hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Rows and first words of the windows of each item length that hold enough benchmark phrases."""
        grams = ngram_hashes(hashes, PHRASE)
        if not len(grams):
            return
        words = np.concatenate([np.zeros(1, np.int32), np.cumsum(self.known.may_hold(hashes), dtype=np.int32)])
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        held = np.flatnonzero(self.phrases.may_hold(grams) & _changes(grams))
        for length, (phrases, least) in self.near.items():
            at = held[np.isin(grams[held], phrases)]
            if len(at) < least:
                continue
            # Windows around every so many phrases that lie close enough together.
            first, last = at[: len(at) - least + 1], at[least - 1 :]
            begin, end = np.maximum(last - (length - PHRASE), 0), np.minimum(first, len(hashes) - length)
            close = end >= begin
            starts = np.unique(expand_ranges(begin[close], (end - begin + 1)[close]))
            starts = starts[words[starts + length] - words[starts] >= length - edits_allowed(length)]
            starts = starts[row[starts] == row[starts + length - 1]]
            if len(starts):
                yield row[starts], length, starts

    def match(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of near windows and items, as window, item and edits."""
        pairs = [_equal_keys(own, keys, order, len(self.words)) for own, keys, order in zip(window_keys(windows, lengths), self.keys, self.order)]
        pair = np.unique(np.concatenate(pairs))
        window, item = pair // len(self.words), pair % len(self.words)
        edits = [
            edit_distances(windows[window[i : i + _CHUNK]], self.words[item[i : i + _CHUNK], : windows.shape[1]])
            for i in range(0, len(pair), _CHUNK)
        ]
        edits = np.concatenate([np.zeros(0, np.int64), *edits]).astype(np.int64)
        ok = edits <= np.array([edits_allowed(n) for n in lengths[window].tolist()], np.int64)
        return window[ok], item[ok], edits[ok]

    def search(self, texts: pa.Array) -> dict[tuple[int, int], tuple[int, int, int]]:
        """For each row and item found there: edits, first word and words of the nearest stretch."""
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = defaultdict(list)
        for part in text_slices(texts):
            hashes, rows = plain_words(part.data, part.bounds)
            for row, length, starts in self.near_windows(hashes, rows):
                for i in range(0, len(starts), _CHUNK):
                    at = starts[i : i + _CHUNK]
                    own = row[i : i + _CHUNK]
                    found[length].append((own + part.first, at - rows[own], hashes[at[:, None] + np.arange(length)]))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        pending: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []
        # Lengths go together until they fill a chunk, since each walk has many small steps.
        for length in sorted(found):
            pending += [(length, *columns) for columns in found.pop(length)]
            if sum(len(p[1]) for p in pending) >= _CHUNK:
                self._match_all(pending, best)
                pending = []
        self._match_all(pending, best)
        return best

    def _match_all(self, pending: list, best: dict) -> None:
        while pending:
            part, size = [], 0
            while pending and size < _CHUNK:
                part.append(pending.pop())
                size += len(part[-1][1])
            lengths = np.concatenate([np.full(len(row), length, np.int64) for length, row, _, _ in part])
            windows = np.zeros((size, lengths.max()), np.uint64)
            at = 0
            for length, row, _, words in part:
                windows[at : at + len(row), :length] = words
                at += len(row)
            rows, starts = (np.concatenate([p[k] for p in part]) for k in (1, 2))
            for w, item, edits in zip(*(x.tolist() for x in self.match(windows, lengths))):
                key, match = (int(rows[w]), int(self.numbers[item])), (edits, int(starts[w]), int(lengths[w]))
                best[key] = min(best.get(key, match), match)


def _equal_keys(own: np.ndarray, keys: np.ndarray, order: np.ndarray, items: int) -> np.ndarray:
    """Pairs of window and item with one key, as window * items + item."""
    left, right = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
    sizes = right - left
    if not sizes.any():
        return np.zeros(0, np.int64)
    window = np.repeat(np.arange(len(own)), sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(left, sizes)
    return window * items + order[place]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id, item_id, start_word, n_words, edits``.

    One row per document row and item, for its nearest stretch and the first of equally near ones;
    words are counted without punctuation. Null or empty texts hold nothing; null items and those
    under three words are not sought. Repeated rows of either table are reported each. If either
    table is empty, so is the result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = with_positions(benchmark.where("item_id is not null and text is not null").select("item_id", "text"), [F.col("item_id")], "_at")
    passes = -(-items.count() // ITEMS_PER_PASS)
    schema = "doc_id long, item_id long, start_word int, n_words int, edits int"
    out = spark.createDataFrame([], schema)
    for number in range(passes):
        found = items.where(F.floor(F.col("_at") / ITEMS_PER_PASS) == number).orderBy("_at").select("item_id", "text").toArrow()
        sequences = []
        for part in text_slices(found["text"]):
            hashes, rows = plain_words(part.data, part.bounds)
            sequences += np.split(hashes, rows[1:-1])
        index = spark.sparkContext.broadcast(ItemIndex(list(zip(found["item_id"].to_pylist(), sequences))))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best = sorted(index.value.search(batch.column(1)).items())
                if best:
                    ids = batch.column(0).to_pylist()
                    rows = [(ids[row], item, start, words, edits) for (row, item), (edits, start, words) in best]
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["doc_id", "item_id", "start_word", "n_words", "edits"]
                    )

        out = out.unionAll(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    found = find_benchmark_passages(docs, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"] == found["_found"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with passages of the benchmark table."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark_passages(docs, benchmark)
