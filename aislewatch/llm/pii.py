r"""Find personal data in texts, with SQL functions and boosted trees turned into SQL.

Strict patterns with checks (octets of an address, the Luhn sum of a card number, the digits of a
phone number) give the sure spans. Looser generators propose many more, overlapping candidates:
numbers in groups, mail addresses with the at sign written out. A gradient-boosted classifier
learns from the corpus what sure spans look like, by format and by the words before them, without
the checks themselves. Candidates apart from sure spans are added if they score above a threshold
calibrated on candidates that the trees were not fitted on.

Positions are code points, the end exclusive.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import cut_lineage

#: Sure kinds in the order of the output. A match begins where the last one ended or where its
#: first run of characters does, so no run is searched again from its middle.
SURE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators of candidates, named for the kind they propose.
LOOSE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
    "card": r"[0-9]{4}(?:[\x20./_-]{1,3}[0-9]{3,6}){2,4}",
    "phone": r"(?:\G|(?<![0-9+]))\(?[0-9]{2,5}\)?(?:[\x20./-]{1,2}\(?[0-9]{2,5}\)?){1,5}",
}
_CUES = {
    "email": r"(?i)(?:e-?mail|contact|write|@)",
    "card": r"(?i)(?:card|visa|credit|account|iban)",
    "phone": r"(?i)(?:phone|tel|call|fax|mobile|dial)",
}
FEATURES = ["size", "digits", "letters", "groups", "separators", "plus", "at", "dots", "luhn", "cue", "glued", "kind_no"]
#: Share of sure spans wanted among the held-out candidates that pass the threshold.
PRECISION = 0.98
_CONTEXT = 24
_SPAN = "struct<start:int,end:int,found:string>"


def _located(text: Column, pattern: str, needed: str) -> Column:
    """Spans of all matches, from what stands between them. ``needed`` is a quick test for any match."""
    gaps, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("found")), lambda p: p["found"].isNotNull())
    return F.when(text.rlike(needed), F.aggregate(pairs, start, placed, lambda s: s["spans"])).otherwise(
        F.array().cast(f"array<{_SPAN}>")
    )


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits' Luhn sum is a multiple of ten."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    added = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(added, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.length(_digits(found))
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return digits.between(16, 19) & _luhn(_digits(found))
    if kind == "phone":
        return digits.between(8, 15)
    return F.lit(True)


def _described(kind: str, text: Column, span: Column) -> Column:
    """A candidate with its features: its format, and what stands around it."""
    found = span["found"]
    before = F.substring(text, F.greatest(span["start"] + 1 - _CONTEXT, F.lit(1)), F.least(span["start"], F.lit(_CONTEXT)))

    def count(pattern: str) -> Column:
        return F.regexp_count(found, F.lit(pattern)).cast("double")

    values = {
        "size": F.length(found).cast("double"),
        "digits": count("[0-9]"),
        "letters": count("[A-Za-z]"),
        "groups": count("[0-9]+"),
        "separators": count("[^0-9A-Za-z]"),
        "plus": found.startswith("+").cast("double"),
        "at": F.contains(found, F.lit("@")).cast("double"),
        "dots": count(r"\."),
        "luhn": _luhn(_digits(found)).cast("double"),
        "cue": before.rlike(_CUES.get(kind, "(?!)")).cast("double"),
        "glued": (before.rlike("[0-9A-Za-z]$") | F.substring(text, span["end"] + 1, F.lit(1)).rlike("[0-9A-Za-z]")).cast("double"),
        "kind_no": F.lit(float(list(SURE).index(kind))),
    }
    return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), *[values[f].alias(f) for f in FEATURES])


def propose(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the sure spans of each kind, and all candidates with features."""
    text = F.col("text")
    needed = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
    loosely = {"email": r"[(\[]at[)\]]", "card": "[0-9]{4}", "phone": "[0-9]{2}"}
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        *[_located(text, pattern, needed[kind]).alias(kind) for kind, pattern in SURE.items()],
        *[_located(text, pattern, loosely[kind]).alias(f"loose_{kind}") for kind, pattern in LOOSE.items()],
    )
    candidates = [
        _described_all(name, kind, text) for kind in SURE for name in ([kind, f"loose_{kind}"] if kind in LOOSE else [kind])
    ]
    sure = [_filter_valid(kind).alias(kind) for kind in SURE]
    return found.select("doc_id", *sure, F.concat(*candidates).alias("candidates"))


def _described_all(name: str, kind: str, text: Column) -> Column:
    return F.transform(name, lambda span: _described(kind, text, span))


def _filter_valid(kind: str) -> Column:
    valid = F.filter(kind, lambda span: _valid(kind, span["found"]))
    return F.transform(valid, lambda span: F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end")))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (span["start"] < other["end"]) & (other["start"] < span["end"]))


def _tree_column(node, value) -> Column:
    """A fitted tree as a nested conditional expression over features."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(value(FEATURES[split.featureIndex()]) <= float(split.threshold()), _tree_column(node.leftChild(), value)).otherwise(
        _tree_column(node.rightChild(), value)
    )


class SpanScorer:
    """Boosted trees over candidates' features, and the margin from which a candidate is taken."""

    def __init__(self, model, least: float):
        self.trees = [(float(w), t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)] if model else []
        self.least = least

    def margin(self, value) -> Column:
        out = F.lit(0.0)
        for weight, root in self.trees:
            out = out + weight * _tree_column(root, value)
        return out

    def accepts(self, span: Column) -> Column:
        return self.margin(lambda name: span[name]) >= self.least if self.trees else F.lit(False)


def fit_scorer(proposed: DataFrame) -> SpanScorer:
    """Learn what sure spans look like, on all candidates; equal ones are counted and weigh as many.

    The margin is the lowest at which enough of the held-out candidates above it are sure spans.
    If either class is missing, or no margin does, nothing is accepted.
    """
    one = proposed.select("doc_id", F.concat(*SURE).alias("sure"), F.explode("candidates").alias("c"))
    label = F.exists("sure", lambda s: (s["start"] == F.col("c.start")) & (s["end"] == F.col("c.end"))).cast("double")
    held = F.pmod(F.xxhash64("doc_id", "c.start", "c.kind"), F.lit(4)) == 0
    rows = one.select(held.alias("held"), label.alias("label"), *[F.col(f"c.{f}") for f in FEATURES])
    keys = ["held", "label", *FEATURES]
    counted = rows.groupBy(*keys).agg(F.count("*").cast("double").alias("weight")).sortWithinPartitions(*keys)
    candidates = cut_lineage(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(counted))
    kinds = {(r["held"], r["label"]) for r in candidates.select("held", "label").distinct().collect()}
    if len(kinds) < 4:
        return SpanScorer(None, 0.0)
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=1, maxMemoryInMB=64, weightCol="weight").fit(candidates.where("not held"))
    scorer = SpanScorer(model, 0.0)
    level = F.round(scorer.margin(F.col), 2)
    every_level = candidates.where("held").groupBy(level.alias("level"))
    counts = every_level.agg(F.sum(F.col("label") * F.col("weight")).alias("sure"), F.sum("weight").alias("all")).collect()
    sure, every, least = 0.0, 0.0, float("inf")
    for row in sorted(counts, key=lambda r: -r["level"]):
        sure, every = sure + row["sure"], every + row["all"]
        if sure >= PRECISION * every:
            least = row["level"] - 0.005
    scorer.least = least
    return scorer


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the sure spans ``email``, ``ip``, ``card`` and ``phone``, and ``added``.

    Spans are structs of kind, start and end, in order of start. A null text counts as empty and
    has none. Rows that repeat give equal results. An empty table gives an empty result.
    """
    proposed = cut_lineage(propose(docs))
    scorer = fit_scorer(proposed)
    sure = F.concat(*SURE)
    added = F.filter("candidates", lambda c: scorer.accepts(c) & ~_overlaps(c, sure))
    spans = F.array_sort(F.array_distinct(F.transform(added, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))))
    return proposed.select("doc_id", *SURE, spans.alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the sure spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    by_kind = [F.array_sort(F.concat(kind, F.filter("added", lambda s: s["kind"] == kind)), _by_start) for kind in SURE]
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in SURE],
        F.sha2(span_list(F.concat(*SURE)), 256).alias("base_sha256"),
        span_list(F.concat(*by_kind)).alias("spans"),
    )


def _by_start(a: Column, b: Column) -> Column:
    return F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(a["end"] - b["end"])
