r"""Quality rules for texts: fixed floor rules, then a decision list learned from labelled documents.

Each document gets a few statistics, computed with SQL functions alone. The floor rules drop very
short and very repetitive texts. Beyond them an ordered list of rules is learned by sequential
covering: a rule is a conjunction of thresholds, grown one condition at a time for the highest
information gain on two thirds of the labelled documents that pass the floor rules, then cut back to what holds on the
other third. The documents it covers are set aside and the next rule is sought. The list reads as
plain conditions, for instance ``symbol_share > 0.31 and word_length > 6.2``.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import cut_lineage

WINDOW = 8
#: What the rules may look at, as SQL over the statistics.
FEATURES = {
    "words": "cast(n_words as double)",
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / n_words",
    "duplicate_lines": "cast(n_dup_lines as double)",
    "repeat_share": "n_repeat_words / n_words",
    "shouted_share": "n_shouted / n_words",
}
_LEVELS = 40
_MOST_RULES, _MOST_CONDITIONS = 8, 3
#: A rule stays if so many of the documents it covers in the pruning third are of low quality.
_PRECISION, _LEAST_COVERED = 0.95, 3


class Condition(NamedTuple):
    feature: str
    above: bool
    level: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.level if self.above else value <= self.level

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.level:.6g}"


Rule = tuple[Condition, ...]


def rule_column(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over the whole text; a null text has none of anything.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that repeat an earlier line), ``n_repeat_words`` (words in
    8-word windows that the text has twice or more) and ``n_shouted`` (runs of two capitals or more).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_shouted"),
        F.when(
            F.size("words") > WINDOW,
            F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
        ).alias("windows"),
    )
    # Windows that occur once drop out when equal ones stand side by side; most texts have no others.
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = counted.withColumn("placed", F.when(F.size("windows") > F.size(F.array_distinct("windows")), placed)).drop("windows")
    pairs = F.arrays_zip(
        F.col("placed").alias("here"),
        F.concat(F.array(F.lit(None)), F.col("placed")).alias("before"),
        F.concat(F.slice("placed", 2, F.greatest(F.size("placed"), F.lit(1))), F.array(F.lit(None))).alias("after"),
    )
    twice = F.filter(
        pairs,
        lambda p: p["here"].isNotNull()
        & (p["here"]["h"].eqNullSafe(p["before"]["h"]) | p["here"]["h"].eqNullSafe(p["after"]["h"])),
    )
    starts = F.array_sort(F.transform(twice, lambda p: p["here"]["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n"), (i + WINDOW).alias("end")),
        lambda s: s["n"],
    )
    return repeated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_shouted",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def floor_failed() -> Column:
    """Under 20 words, or more than 30 in 100 of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _features(stats: DataFrame) -> DataFrame:
    return stats.withColumns({name: F.coalesce(F.expr(f"try_divide({sql.replace(' / ', ', ')})") if " / " in sql else F.expr(sql), F.lit(0.0)) for name, sql in FEATURES.items()})


def _gain(low: int, high: int, all_low: int, all_high: int) -> float:
    """FOIL information gain of narrowing a rule's cover; ``low`` counts low-quality documents."""
    if not low or not all_low:
        return 0.0
    return low * (math.log2(low / (low + high)) - math.log2(all_low / (all_low + all_high)))


def _bin(name: str, cuts: list[float]) -> Column:
    """How many of the levels lie below a feature's value."""
    below = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(name))
    return F.struct(F.lit(name).alias("feature"), F.size(below).alias("bin"))


def _best_condition(covered: DataFrame, levels: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest gain, from counts per feature, level and label."""
    values = F.explode(F.array(*[_bin(name, cuts) for name, cuts in levels.items()]))
    counts = covered.select("low", values.alias("v")).groupBy("v.feature", "v.bin").agg(
        F.sum("low").alias("low"), F.sum(1 - F.col("low")).alias("high")
    )
    table: dict[str, dict[int, tuple[int, int]]] = {name: {} for name in levels}
    for row in counts.collect():
        table[row["feature"]][row["bin"]] = (row["low"], row["high"])
    best, best_gain = None, 1e-9
    for name in sorted(levels):
        all_low, all_high = (sum(c[k] for c in table[name].values()) for k in (0, 1))
        below = [0, 0]
        for i, level in enumerate(levels[name]):
            low, high = table[name].get(i, (0, 0))
            below = [below[0] + low, below[1] + high]
            for above, part in ((False, below), (True, [all_low - below[0], all_high - below[1]])):
                if (gain := _gain(*part, all_low, all_high)) > best_gain:
                    best, best_gain = Condition(name, above, level), gain
    return best


def _centred(condition: Condition, rows: DataFrame) -> Condition:
    """The condition with its level in the middle of the gap between labelled values around it."""
    value = F.col(condition.feature)
    below, above = rows.agg(F.max(F.when(value <= condition.level, value)), F.min(F.when(value > condition.level, value))).first()
    return condition if below is None or above is None else condition._replace(level=(below + above) / 2)


def _pruned(rule: Rule, held: DataFrame) -> tuple[Rule, float, int]:
    """The beginning of the rule that does best on documents it wasn't grown on, with its precision and cover."""
    sums = []
    for n in range(1, len(rule) + 1):
        covers = rule_column(rule[:n])
        sums += [F.sum(F.when(covers, F.col("low"))), F.sum(F.when(covers, 1))]
    found = [x or 0 for x in held.agg(*[s.alias(str(i)) for i, s in enumerate(sums)]).first()]
    scores = []
    for n in range(1, len(rule) + 1):
        low, covered = found[2 * n - 2 : 2 * n]
        scores.append(((2 * low - covered) / covered if covered else -1.0, -n, low / covered if covered else 0.0, covered))
    _, length, precision, covered = max(scores)
    return rule[:-length], precision, covered


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """An ordered decision list for ``low`` (1 for low quality) over the statistics of labelled documents."""
    rows = cut_lineage(
        _features(labelled).select("low", *FEATURES, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("_held"))
    )
    quantiles = rows.agg(
        *[F.percentile_approx(name, [(i + 0.5) / _LEVELS for i in range(_LEVELS)], 10_000).alias(name) for name in FEATURES],
        *[F.percentile_approx(F.when(F.col("low") == 1, F.col(name)), [(i + 0.5) / _LEVELS for i in range(_LEVELS)], 10_000).alias(f"low_{name}") for name in FEATURES],
    ).first()
    levels = {name: sorted({*(quantiles[name] or []), *(quantiles[f"low_{name}"] or [])}) for name in FEATURES}
    levels = {name: cuts for name, cuts in levels.items() if cuts}
    rules: list[Rule] = []
    left = F.lit(True)
    while levels and len(rules) < _MOST_RULES:
        rest = rows.where(left)
        rule: Rule = ()
        while len(rule) < _MOST_CONDITIONS:
            found = _best_condition(rest.where(~F.col("_held") & rule_column(rule)), levels)
            if found is None:
                break
            rule += (_centred(found, rows),)
        if not rule:
            break
        rule, precision, covered = _pruned(rule, rest.where("_held"))
        if precision < _PRECISION or covered < _LEAST_COVERED:
            break
        rules.append(rule)
        left = left & ~rule_column(rule)
    return rules


def judge(stats: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule``, the first learned rule that holds, and ``kept``: neither it nor a floor rule does."""
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        first = F.when(rule_column(rule), F.lit(" and ".join(map(str, rule)))).otherwise(first)
    judged = _features(stats).withColumn("rule", first)
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).drop(*FEATURES)


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from ``labels`` (``doc_id``, ``quality``).

    Rows of ``docs`` that repeat are judged alike. Labels that are null or have no document are
    left out; without usable labels only the floor rules apply. An empty table gives an empty result.
    """
    stats = cut_lineage(text_statistics(docs).withColumn("base_failed", floor_failed()))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max((F.col("quality") == 0).cast("int")).alias("low"))
    return judge(stats, learn_rules(stats.where("not base_failed").join(known, "doc_id")))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return apply_quality_rules(docs, labels)
