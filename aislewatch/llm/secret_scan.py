r"""Find secrets in texts: fixed patterns, and a linear-chain conditional random field beyond them.

The patterns find assignments to secret-like names, access keys and long hexadecimal strings. The
random field tags words as *begin*, *inside* or *outside* of a secret from their shape, their
neighbours and a few features of the whole text, and is decoded by Viterbi. It learns from the
patterns' own spans in a sample of the corpus, without being shown the patterns, and so adds
secrets that look alike but miss a pattern's form. Only stretches around words with a digit or an
assignment sign are tagged; all other words are outside.

Spans are in code points, the end exclusive.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import ship_package
from .ordering import hash_sample
from .pii import span_list
from .words import find_words, text_slices

KINDS = ("assign", "access", "hex")
ADDED = "secret"
#: Pattern and the group whose length decides, with the least length.
PATTERNS = {
    "assign": (re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), 2, 6),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(rb"[0-9a-f]{24,}"), 0, 24),
}
#: About so many documents at most, drawn by hash, fit the random field.
SAMPLE_ROWS = 20_000
#: Words on either side of a suspicious one that are tagged with it.
CONTEXT = 3
_FEATURE_BITS = 14
_OUT, _BEGIN, _IN = 0, 1, 2

_DIGIT, _SIGN, _HEX = (np.zeros(256, dtype=bool) for _ in range(3))
_DIGIT[48:58] = True
_SIGN[[ord("="), ord(":")]] = True
_HEX[48:58] = _HEX[97:103] = True


def pattern_spans(text: bytes) -> list[tuple[int, int, str]]:
    """Byte spans of the fixed patterns, by start and then kind."""
    found = []
    for kind in KINDS:
        pattern, group, least = PATTERNS[kind]
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if len(m.group(group)) >= least]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _shape(word: bytes) -> str:
    kinds = "".join(
        "0" if 48 <= b < 58 else "a" if 97 <= b < 123 else "A" if 65 <= b < 91 else "u" if b >= 128 else chr(b) for b in word[:64]
    )
    return re.sub(r"(.)\1+", r"\1+", kinds)


def _word_features(word: bytes) -> list[str]:
    shape = _shape(word)
    turns = len(re.findall(r"[0-9]+|[A-Za-z]+", word[:64].decode("latin-1")))
    core = word.strip(b"\"'.,;:=#$%&*!").lower()
    return [
        f"shape {shape[:10]}",
        f"length {min(len(word) // 4, 12)}",
        f"turns {min(turns, 8)}",
        f"word {core[:12].decode('latin-1')}" if core.isalpha() else "word -",
        f"sign {b'=' in word or b':' in word}",
    ]


def _feature_ids(words: list[bytes], text_features: list[str]) -> np.ndarray:
    """Hashed features per word: its own, its neighbours' and the text's."""
    own = [_word_features(w) for w in words]
    edge = ["none"] * 5
    rows = []
    for i, features in enumerate(own):
        before, after = own[i - 1] if i else edge, own[i + 1] if i + 1 < len(own) else edge
        names = features + ["-1 " + f for f in before[:4]] + ["+1 " + f for f in after[:4]] + text_features
        rows.append([zlib.crc32(n.encode()) & ((1 << _FEATURE_BITS) - 1) for n in names])
    return np.array(rows, np.int32)


def _stretches(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, object]]:
    """Row, first and last word (exclusive) of each stretch of words to tag, with all words."""
    words = find_words(data, bounds)
    if not len(words.starts):
        return
    seen = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_DIGIT[data] | _SIGN[data], out=seen[1:])
    rows = words.row_of_word()
    at = np.flatnonzero(seen[words.ends] > seen[words.starts])
    first = np.maximum(at - CONTEXT, words.rows[rows[at]])
    last = np.minimum(at + CONTEXT + 1, words.rows[rows[at] + 1])
    i = 0
    while i < len(at):
        j = i
        while j + 1 < len(at) and first[j + 1] <= last[j] and rows[at[j + 1]] == rows[at[i]]:
            j += 1
        yield int(rows[at[i]]), int(first[i]), int(last[j]), words
        i = j + 1


def _text_features(data: np.ndarray, start: int, end: int) -> list[str]:
    size = int(end - start)
    signs = int(_SIGN[data[start:end]].sum())
    return [f"text size {size.bit_length()}", f"text signs {(1000 * signs // max(size, 1)).bit_length()}"]


class RandomField:
    """Weights of a linear-chain CRF over hashed binary features and three tags."""

    def __init__(self, emission: np.ndarray, transition: np.ndarray):
        self.emission, self.transition = emission, transition

    @classmethod
    def fit(cls, sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.1, decay: float = 1e-4):
        """Maximise the penalised likelihood of the tags, by Adam over all sequences at once."""
        emission, transition = np.zeros((1 << _FEATURE_BITS, 3)), np.zeros((3, 3))
        if not sequences:
            emission[:, _OUT] = 1.0
            return cls(emission, transition)
        features, tags, length = _padded(sequences)
        n, longest = tags.shape
        inside = np.arange(longest) < length[:, None]
        truth = np.eye(3)[tags] * inside[..., None]
        pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        moments = [np.zeros_like(emission), np.zeros_like(emission), np.zeros_like(transition), np.zeros_like(transition)]
        for step in range(1, steps + 1):
            score = emission[features].sum(axis=2)
            forward = np.zeros((n, longest, 3))
            backward = np.zeros((n, longest, 3))
            forward[:, 0] = score[:, 0]
            for t in range(1, longest):
                forward[:, t] = score[:, t] + _log_sum(forward[:, t - 1, :, None] + transition, 1)
            for t in range(longest - 2, -1, -1):
                ahead = _log_sum(transition + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
                backward[:, t] = np.where(inside[:, t + 1, None], ahead, 0.0)
            total = _log_sum(forward[np.arange(n), length - 1], 1)
            chance = np.exp(forward + backward - total[:, None, None]) * inside[..., None]
            joint = np.zeros((3, 3))
            for t in range(1, longest):
                p = forward[:, t - 1, :, None] + transition + (score[:, t] + backward[:, t])[:, None, :] - total[:, None, None]
                joint += (np.exp(np.minimum(p, 0)) * inside[:, t, None, None]).sum(axis=0)
            slope = np.zeros_like(emission)
            for tag in range(3):
                excess = np.repeat((truth - chance)[..., tag].ravel(), features.shape[2])
                slope[:, tag] = np.bincount(features.ravel(), excess, len(emission))
            for weights, gradient, k in ((emission, slope / n, 0), (transition, (pairs - joint) / n, 2)):
                gradient = gradient - decay * weights
                moments[k] = 0.9 * moments[k] + 0.1 * gradient
                moments[k + 1] = 0.99 * moments[k + 1] + 0.01 * gradient**2
                weights += rate * (moments[k] / (1 - 0.9**step)) / (np.sqrt(moments[k + 1] / (1 - 0.99**step)) + 1e-8)
        return cls(emission, transition)

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest tags of each sequence, by Viterbi; sequences of like length go together."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        at = 0
        while at < len(order):
            most = max(2 * len(sequences[order[at]]), 16)
            group = [i for i in order[at : at + 4096] if len(sequences[i]) <= most]
            at += len(group)
            features, _, length = _padded([(sequences[i], np.zeros(len(sequences[i]), np.int64)) for i in group])
            score = self.emission[features].sum(axis=2)
            best, back = score[:, 0], np.zeros(features.shape[:2] + (3,), np.int8)
            ends = np.where((length == 1)[:, None], best, 0.0)
            for t in range(1, features.shape[1]):
                step = best[:, :, None] + self.transition
                back[:, t] = step.argmax(axis=1)
                best = step.max(axis=1) + score[:, t]
                ends = np.where((length == t + 1)[:, None], best, ends)
            tag = ends.argmax(axis=1)
            tags = np.zeros(features.shape[:2], np.int64)
            for t in range(features.shape[1] - 1, -1, -1):
                tags[:, t] = tag
                tag = np.where(t < length, back[np.arange(len(group)), t, tag], tag) if t else tag
            for k, i in enumerate(group):
                out[i] = tags[k, : length[k]]
        return out


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - most).sum(axis=axis)) + most.squeeze(axis)


def _padded(sequences: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    length = np.array([len(t) for _, t in sequences])
    features = np.zeros((len(sequences), length.max(), sequences[0][0].shape[1]), np.int32)
    tags = np.zeros((len(sequences), length.max()), np.int64)
    for i, (ids, tag) in enumerate(sequences):
        features[i, : len(ids)], tags[i, : len(tag)] = ids, tag
    return features, tags, length


def fit_field(docs: DataFrame) -> RandomField:
    """Learn the random field from the patterns' spans in a bounded sample of documents."""
    ship_package(docs.sparkSession)

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = [], []
            for part in text_slices(batch.column(0)):
                for row, first, last, words in _stretches(part.data, part.bounds):
                    start, end = part.bounds[row], part.bounds[row + 1]
                    left, right = int(words.starts[first]), int(words.ends[last - 1])
                    spans = pattern_spans(part.data[left:right].tobytes())
                    last = min(last, first + 64)  # a very long stretch is shown in part
                    pieces = [part.data[a:b].tobytes() for a, b in zip(words.starts[first:last], words.ends[first:last])]
                    tag = np.zeros(len(pieces), np.int64)
                    for a, b, _ in spans:
                        over = np.flatnonzero((words.starts[first:last] < left + b) & (words.ends[first:last] > left + a))
                        tag[over] = _IN
                        tag[over[:1]] = _BEGIN
                    ids.append(_feature_ids(pieces, _text_features(part.data, start, end)).tobytes())
                    tags.append(tag.tolist())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(tags, pa.list_(pa.int64()))], names=["ids", "tags"])

    sample = hash_sample(docs, F.col("doc_id"), SAMPLE_ROWS).select("text")
    rows = sample.mapInArrow(tagged, "ids binary, tags array<long>")
    # The field needs few examples of stretches without a secret, and they are most.
    with_secret = F.exists("tags", lambda t: t > 0)
    found = rows.where(with_secret | (F.pmod(F.xxhash64("ids"), F.lit(4)) == 0)).limit(SAMPLE_ROWS).collect()
    ordered = sorted((bytes(r["ids"]), tuple(r["tags"])) for r in found)
    return RandomField.fit([(np.frombuffer(i, np.int32).reshape(len(t), -1), np.array(t)) for i, t in ordered])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``spans``, structs of kind, start and end in order of start.

    Kinds are those of the patterns, and ``secret`` for what the random field adds apart from
    them. A null text counts as empty and has no spans. Repeated rows give equal results. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(fit_field(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for part in text_slices(batch.column(1)):
                added = _field_spans(shared.value, part.data, part.bounds)
                for row in sorted(set(added) | set(_suspects(part.data, part.bounds))):
                    start = part.bounds[row]
                    text = part.data[start : part.bounds[row + 1]].tobytes()
                    sure = pattern_spans(text)
                    extra = [(a - start, b - start, ADDED) for a, b in added.get(row, [])]
                    extra = [s for s in extra if not any(s[0] < b and a < s[1] for a, b, _ in sure)]
                    spans[part.first + row] = _code_points(text, sorted(sure + extra, key=lambda s: (s[0], (*KINDS, ADDED).index(s[2]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _suspects(data: np.ndarray, bounds: np.ndarray) -> list[int]:
    """Rows that can hold a pattern: with an assignment sign, a long run of hexadecimal digits, or AKIA."""
    at = [np.flatnonzero(_SIGN[data])]
    if len(data) >= 24:
        runs = np.concatenate([np.zeros(1, np.int32), np.cumsum(_HEX[data], dtype=np.int32)])
        at.append(np.flatnonzero(runs[24:] - runs[:-24] == 24))
    at.append(np.array([m.start() for m in re.finditer(b"AKIA", data.tobytes())], np.int64))
    return np.unique(np.searchsorted(bounds, np.concatenate(at), side="right") - 1).tolist()


def _field_spans(field: RandomField, data: np.ndarray, bounds: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Byte spans that the random field finds, by row."""
    stretches, sequences = [], []
    for row, first, last, words in _stretches(data, bounds):
        pieces = [data[a:b].tobytes() for a, b in zip(words.starts[first:last], words.ends[first:last])]
        stretches.append((row, words.starts[first:last], words.ends[first:last]))
        sequences.append(_feature_ids(pieces, _text_features(data, bounds[row], bounds[row + 1])))
    found: dict[int, list[tuple[int, int]]] = {}
    for (row, starts, ends), tags in zip(stretches, field.decode(sequences)):
        i = 0
        while i < len(tags):
            j = i + 1
            if tags[i] != _OUT:
                while j < len(tags) and tags[j] == _IN:
                    j += 1
                found.setdefault(row, []).append((int(starts[i]), int(ends[j - 1])))
            i = j
    return found


def _code_points(text: bytes, spans: list[tuple[int, int, str]]) -> list[dict]:
    """Spans counted in code points instead of bytes."""
    data = np.frombuffer(text, np.uint8)
    before = np.concatenate([np.zeros(1, np.int64), np.cumsum((data & 0xC0) != 0x80)]) if spans else None
    return [{"kind": k, "start": int(before[a]), "end": int(before[b])} for a, b, k in spans]


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts, a digest of the patterns' spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    sure = F.filter("spans", lambda s: s["kind"] != ADDED)
    return found.select("doc_id", *[_count(k) for k in KINDS], F.sha2(span_list(sure), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
