"""Token-id files: Byte-level BPE ids, compressed by grammar, readable document by document.

Documents are range-partitioned by id, encoded, and stored in blocks of about ``BLOCK_TOKENS``
ids. Each block has its own Re-Pair grammar: the frequent neighbouring pairs of symbols are
replaced by new symbols, again and again, while that still shortens the block. The block holds

``part, block``                 its place: partition, and number in it
``tokens_before, n_tokens``     ids before it in its partition, and its own
``doc_ids, symbol_ends``        its documents and where each ends in ``symbols``
``symbols``                     what is left of the ids, as little-endian unsigned integers
``width``                       bytes per symbol
``rule_left, rule_right``       what each new symbol stands for (unsigned 32 bits)
``rule_lengths``                how many ids each new symbol expands to (unsigned 32 bits)
``base``                        the number of the first new symbol

No pair spans two documents, so one document is decoded from its own symbols alone, and the
expansion lengths tell where an id lies without expanding what comes before. Blocks are rows of
a Parquet table, so Spark's commit protocol covers lost executors and any file system serves.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..runtime import ship_package, table_path
from ..sources.sinks import replace_table
from .words import expand_ranges

END_ID = 2
BLOCK_TOKENS = 1 << 18
CACHED_PIECES = 600_000
#: A rule takes the room of six symbols, so a pair gets one if it occurs more often than that in a block.
MIN_PAIRS = 7

BLOCK_SCHEMA = (
    "part int, block int, tokens_before long, n_tokens long, doc_ids array<long>, symbol_ends binary, symbols binary, "
    "width int, rule_left binary, rule_right binary, rule_lengths binary, base int"
)


def _byte_letters() -> str:
    """Byte-level vocabularies write a byte as its Latin-1 letter if that is visible, else as the next letter from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return "".join(chr(b if b in visible else 256 + hidden.index(b)) for b in range(256))


_BYTE_LETTERS = _byte_letters()


class PieceEncoder(dict):
    """Encodes texts piece by piece, each distinct piece once.

    The vocabulary's split pattern always cuts before a single space that follows other text, and on
    both sides of a single line end, so a text's ids are those of its pieces in a row: words that a
    space or a line end precedes. Texts with two white-space characters in a row, where that does not
    hold, are encoded whole, and so are texts that spell out a special token. The dictionary maps a
    piece to its number; it starts anew when it holds ``CACHED_PIECES`` pieces.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([r"[\s\x0b\x1c-\x1f\x{85}\pZ]{2}", *special])
        self.stops = {c: tokenizer.token_to_id(c) for c in ".,"}
        self.line_end = tokenizer.token_to_id(_BYTE_LETTERS[10])
        self.fresh: list[str] = []
        self.flat, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.fresh.append(piece)
        return number

    def _learn(self) -> None:
        """Encode the pieces that are new."""
        ids: list[int] = []
        lengths: list[int] = []
        tokenize = self.tokenizer.model.tokenize
        odd = {}
        for piece in self.fresh:
            before, word, stop = " ", piece, ""
            if not piece.isalpha():
                if piece.endswith("\n\n"):
                    before, word = "", piece[:-2]
                elif piece.startswith("\n"):
                    before, word = "\n", piece[1:]
                text = word
                word = text.rstrip(".,")
                stop = text[len(word) :]
            # Latin words and their full stops are split as the pattern would split them.
            plain = word.isascii()
            if word.isalpha() and len(stop) < 2 and (plain or max(word) < "\u0250"):
                if not plain:
                    word = codecs.charmap_decode(word.encode(), "strict", _BYTE_LETTERS)[0]
                found = [t.id for t in tokenize("Ġ" + word if before == " " else word)]
                if before == "\n":
                    found.insert(0, self.line_end)
                if stop:
                    found.append(self.stops[stop])
                ids += found
                lengths.append(len(found))
            else:
                odd[len(lengths)] = before + word + stop
                lengths.append(0)
        sizes = np.array(lengths, np.int64)
        flat = np.array(ids, np.uint32)
        if odd:
            places, texts = list(odd), list(odd.values())
            more: list[int] = []
            owner: list[int] = []
            for at in range(0, len(texts), 4096):
                encoded = self.tokenizer.encode(texts[at : at + 4096], is_pretokenized=True, add_special_tokens=False)
                more += encoded.ids
                owner += [places[at + i] for i in encoded.word_ids]
            order = np.argsort(np.concatenate([np.repeat(np.arange(len(sizes)), sizes), np.array(owner, np.int64)]), kind="stable")
            flat = np.concatenate([flat, np.array(more, np.uint32)])[order]
            sizes += np.bincount(np.array(owner, np.int64), minlength=len(sizes))
        self.flat = np.concatenate([self.flat, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.fresh = []

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self) > CACHED_PIECES:
            self.clear()
            self.flat, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        texts, uncut = column.to_pylist(), pc.match_substring_regex(column, self.whole).to_pylist()
        pieces: list[str] = []
        counts, whole = np.zeros(len(texts), np.int64), {}
        for i, text in enumerate(texts):
            if not text:
                continue
            if uncut[i]:
                whole[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                continue
            parts = text.replace("\n", " \n").split(" ")
            parts[0] += "\n\n"  # marks the piece without a space before it; no piece has this in it
            counts[i] = len(parts)
            pieces += parts
        numbers = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        if self.fresh:
            self._learn()
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ids = self.flat[expand_ranges(starts, sizes)]
        before = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
        ends = before[np.cumsum(counts)]
        lengths = np.diff(ends, prepend=0)
        if whole:
            cut = np.split(ids, ends[:-1])
            for i, found in whole.items():
                cut[i], lengths[i] = found, len(found)
            ids = np.concatenate(cut)
        return ids, lengths


@functools.cache
def _encoder(vocabulary: str) -> PieceEncoder:
    """The encoder of a worker process: a task goes on with the pieces that earlier ones learned."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return PieceEncoder(Tokenizer.from_file(vocabulary))


def _numbered(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs in order, and each pair's number among them.

    Pairs and places fit in 64 bits together unless symbols are very many. Sorting those is several
    times faster than sorting places by pair.
    """
    left, right = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
    wide, places = int(max(left.max(), right.max())).bit_length(), len(pairs).bit_length()
    if 2 * wide + places > 64:
        return np.unique(pairs, return_inverse=True)
    packed = np.sort((left << np.uint64(wide) | right) << np.uint64(places) | np.arange(len(pairs), dtype=np.uint64))
    found = packed >> np.uint64(places)
    new = np.append(True, found[1:] != found[:-1])
    number = np.empty(len(pairs), np.int64)
    number[(packed & np.uint64((1 << places) - 1)).astype(np.int64)] = np.cumsum(new) - 1
    distinct = found[new]
    return distinct >> np.uint64(wide) << np.uint64(32) | distinct & np.uint64((1 << wide) - 1), number


def compress(ids: np.ndarray, doc_ends: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over one block: the symbols left, where documents end in them, and the rules.

    Every round gives a new symbol to the pairs that occur at least ``MIN_PAIRS`` times and replaces
    them, of overlapping ones the more frequent. It ends when no pair occurs that often.
    """
    symbols = ids.astype(np.uint32)
    closing = np.zeros(len(symbols), dtype=bool)
    filled = doc_ends[np.diff(doc_ends, prepend=0) > 0]
    closing[filled - 1] = True
    lefts, rights = [], []
    rules = 0
    # Where pairs may be frequent. A rare pair never becomes frequent later, only those with new symbols are looked at anew.
    at = np.flatnonzero(~closing)
    while len(at):
        pairs, pair = _numbered(symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1])
        count = np.bincount(pair, minlength=len(pairs))
        often = count[pair] >= MIN_PAIRS
        at, pair = at[often], pair[often]
        if not len(at):
            break
        frequent = at
        # Where a pair overlaps itself in a row, take every other one, beginning with the first.
        run = np.concatenate([np.zeros(1, bool), (np.diff(at) == 1) & (np.diff(pair) == 0)])
        place = np.arange(len(at))
        first = (place - np.maximum.accumulate(np.where(run, 0, place))) % 2 == 0
        at, pair = at[first], pair[first]
        rank = count[pair] * len(pairs) + pair
        after = (np.diff(at) == 1) & (rank[1:] > rank[:-1])
        before = (np.diff(at) == 1) & ~after
        wins = ~(np.append(after, False) | np.append(False, before))
        at, pair = at[wins], pair[wins]
        ruled = np.bincount(pair, minlength=len(pairs)) >= MIN_PAIRS
        at, pair = at[ruled[pair]], pair[ruled[pair]]
        if not len(at):
            break
        number = base + rules + np.cumsum(ruled) - 1
        rules += int(ruled.sum())
        lefts.append((pairs[ruled] >> np.uint64(32)).astype(np.uint32))
        rights.append(pairs[ruled].astype(np.uint32))
        symbols[at] = number[pair]
        closing[at] = closing[at + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        again = np.zeros(len(symbols), dtype=bool)
        again[frequent] = again[at] = True
        # The symbol before a new one may be new itself, and then begins two places before it.
        again[np.maximum(at - 1, 0)] = again[np.maximum(at - 2, 0)] = True
        kept = np.flatnonzero(keep)
        symbols, closing, again = symbols[kept], closing[kept], again[kept]
        at = np.flatnonzero(again & ~closing)
    ends = np.zeros(len(doc_ends), np.int64)
    ends[np.diff(doc_ends, prepend=0) > 0] = np.flatnonzero(closing) + 1
    none = np.zeros(0, np.uint32)
    return symbols, np.maximum.accumulate(ends), np.concatenate([none, *lefts]), np.concatenate([none, *rights])


def rule_lengths(left: np.ndarray, right: np.ndarray, base: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths: list[int] = []
    for a, b in zip(left.tolist(), right.tolist()):
        lengths.append((lengths[a - base] if a >= base else 1) + (lengths[b - base] if b >= base else 1))
    return np.array(lengths, np.int64)


def rule_expansions(left: np.ndarray, right: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids that each rule stands for, in a row, and their numbers. Rules use earlier ones only."""
    expanded: list[list[int]] = []
    for a, b in zip(left.tolist(), right.tolist()):
        expanded.append((expanded[a - base] if a >= base else [a]) + (expanded[b - base] if b >= base else [b]))
    lengths = np.fromiter(map(len, expanded), np.int64, len(expanded))
    return np.fromiter((x for e in expanded for x in e), np.uint32, int(lengths.sum())), lengths


def decode(symbols: np.ndarray, flat: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """Expand symbols back to ids, given the expansions of all rules."""
    ruled = symbols >= base
    numbers = np.where(ruled, symbols.astype(np.int64) - base, 0)
    sizes = np.where(ruled, lengths[numbers] if len(lengths) else 1, 1)
    starts = np.cumsum(lengths) - lengths
    # Plain ids come after the rules' expansions in one pool.
    pool = np.concatenate([flat, symbols.astype(np.uint32)])
    origin = np.where(ruled, starts[numbers] if len(lengths) else 0, len(flat) + np.arange(len(symbols)))
    return pool[expand_ranges(origin, sizes)]


def write_token_table(docs: DataFrame, vocabulary: str, table: str) -> str:
    """Encode every text, in ascending ``doc_id`` order, into a new version of ``table``; returns its path.

    ``vocabulary`` is a tokenizer file on the driver; it is shipped to the tasks. Each document
    ends with id 2. A null or empty text has that id alone. Rows that share a ``doc_id`` are
    written one after the other; a null ``doc_id`` comes first. An empty table gives no blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        base = max(json.load(file)["model"]["vocab"].values()) + 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        part, block, before = TaskContext.get().partitionId(), 0, 0
        ids: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        sizes: list[int] = []
        held = 0

        def packed() -> pa.RecordBatch:
            every = np.concatenate(ids)
            symbols, ends, left, right = compress(every, np.cumsum(sizes), first_symbol)
            lengths = rule_lengths(left, right, first_symbol)
            width = 2 if first_symbol + len(left) < 1 << 16 else 4
            row = {
                "part": part, "block": block, "tokens_before": before, "n_tokens": held,
                "doc_ids": list(doc_ids),
                "symbol_ends": ends.astype("<u4").tobytes(), "symbols": symbols.astype(f"<u{width}").tobytes(),
                "width": width, "rule_left": left.astype("<u4").tobytes(), "rule_right": right.astype("<u4").tobytes(),
                "rule_lengths": lengths.astype("<u4").tobytes(), "base": first_symbol,
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_SCHEMA)

        first_symbol = max(base, encoder.tokenizer.get_vocab_size())
        for batch in batches:
            numbers, texts = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(numbers), 256):
                found, lengths = encoder.encode(texts.slice(at, 256))
                starts = np.cumsum(lengths) - lengths
                for k, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist())):
                    ids += [found[start : start + length], np.array([END_ID], np.uint32)]
                    doc_ids.append(numbers[at + k])
                    sizes.append(length + 1)
                    held += length + 1
                    if held >= BLOCK_TOKENS:
                        yield packed()
                        block, before, held = block + 1, before + held, 0
                        ids, doc_ids, sizes = [], [], []
        if doc_ids:
            yield packed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return replace_table(ordered.mapInArrow(encode, BLOCK_SCHEMA), table)


_ARROW_SCHEMA = pa.schema(
    [
        ("part", pa.int32()), ("block", pa.int32()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("symbol_ends", pa.binary()), ("symbols", pa.binary()), ("width", pa.int32()), ("rule_left", pa.binary()),
        ("rule_right", pa.binary()), ("rule_lengths", pa.binary()), ("base", pa.int32()),
    ]
)


def block_documents(row: dict) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of one block with their ids."""
    symbols = np.frombuffer(row["symbols"], f"<u{row['width']}")
    flat, lengths = rule_expansions(np.frombuffer(row["rule_left"], "<u4"), np.frombuffer(row["rule_right"], "<u4"), row["base"])
    sizes = np.ones(len(symbols), np.int64)
    ruled = symbols >= row["base"]
    sizes[ruled] = lengths[symbols[ruled].astype(np.int64) - row["base"]]
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
    ids = decode(symbols, flat, lengths, row["base"])
    start = 0
    for doc_id, end in zip(row["doc_ids"], total[np.frombuffer(row["symbol_ends"], "<u4")].tolist()):
        yield doc_id, ids[start:end]
        start = end


def document_ids(row: dict, number: int) -> np.ndarray:
    """The ids of one document of a block, expanding nothing else."""
    ends = np.frombuffer(row["symbol_ends"], "<u4")
    start = int(ends[number - 1]) if number else 0
    left, right = np.frombuffer(row["rule_left"], "<u4"), np.frombuffer(row["rule_right"], "<u4")
    out, stack = [], np.frombuffer(row["symbols"], f"<u{row['width']}")[start : int(ends[number])].tolist()[::-1]
    while stack:
        symbol = stack.pop()
        if symbol >= row["base"]:
            stack += [int(right[symbol - row["base"]]), int(left[symbol - row["base"]])]
        else:
            out.append(symbol)
    return np.array(out, np.uint32)


def token_digests(blocks: DataFrame) -> DataFrame:
    """Decode a token table: per document its first id's position, its ids' number and their CRC-32."""
    ship_package(blocks.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = [(d, len(x), zlib.crc32(x.astype("<u4").tobytes())) for d, x in block_documents(row)]
                sizes = np.array([n for _, n, _ in found], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(found), pa.int32()), pa.array([d for d, _, _ in found], pa.int64()),
                        pa.array(row["tokens_before"] + np.cumsum(sizes) - sizes), pa.array(sizes),
                        pa.array([c for _, _, c in found], pa.int64()),
                    ],
                    names=["part", "doc_id", "at", "n_tokens", "ids_crc32"],
                )

    docs = blocks.mapInArrow(digest, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    # One row per written partition: how many ids come before it.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    parts = parts.select("part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    return docs.join(parts, "part").select("doc_id", (F.col("_before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_files(docs: DataFrame, vocabulary: str, table: str) -> DataFrame:
    """Write the token table of ``docs`` and return what reading it back gives.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end
    id) and ``ids_crc32`` (CRC-32 of its ids as little-endian unsigned 32-bit integers).
    """
    spark = docs.sparkSession
    return token_digests(spark.read.parquet(write_token_table(docs, vocabulary, table)))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files and read them back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), table_path(spark, "document_tokens"))
