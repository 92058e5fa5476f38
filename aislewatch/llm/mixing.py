"""Mix a corpus from its sources in wanted proportions, by systematic sampling.

Every source gets a share of the corpus's words by weight, but at most ``cap`` times its own
words; what a full source leaves is shared out again by weight. A document of a source is then
expected ``target / source size`` times. The documents of a source stand in a row, their
expected copies are summed up along it, a random offset is added, and a document is taken
once for every whole number that its stretch of the sum crosses. So no document is taken more
than ``cap`` times (rounded up), and a source's words differ from their target by about one
document's size, since the row is ordered by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import cut_lineage
from .ordering import with_positions

#: Random offsets tried for each source.
DRAWS = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """Per source: its words ``source_size`` and the words ``target`` that the mix should take.

    Sources are weighted in code-point order, null last, by ``weights`` over and over.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").asc_nulls_last()]
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_at") % len(weights) + 1).cast("int"))
    sources = cut_lineage(
        with_positions(totals, order, "_at").select(
            "source", "source_size", weight.cast("double").alias("_weight"), (cap * F.col("source_size")).alias("_most")
        )
    )
    whole = sources.agg(F.sum("source_size")).first()[0] or 0
    # The water level: words per unit of weight. It rises each time sources reach their cap.
    level = 0.0
    while True:
        full = F.col("_most") <= level * F.col("_weight")
        taken, open_weight = sources.agg(
            F.sum(F.when(full, F.col("_most"))), F.sum(F.when(~full, F.col("_weight")))
        ).first()
        higher = (whole - (taken or 0.0)) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    target = F.least(F.col("_most"), F.lit(level) * F.col("_weight"))
    return sources.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0, seed: int = 11
) -> DataFrame:
    """How often the mix takes each document.

    Needs ``doc_id``, ``text`` and ``source``; returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words taken).
    A null or empty text has size 0 and ``taken`` 0, though it may have copies. A null source is
    a source of its own. Rows that repeat are separate documents. An empty table gives an empty
    result. Equal input and seed give equal copies, however the rows are partitioned.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col("doc_id")]
    placed = cut_lineage(with_positions(sizes, order, "_at"))
    firsts = placed.groupBy("source").agg(F.min("_at").alias("_first"), F.count("*").alias("_docs"))
    targets = source_targets(placed, weights, cap)
    per_source = cut_lineage(
        targets.alias("t")
        .join(firsts.alias("f"), F.col("t.source").eqNullSafe(F.col("f.source")))
        .select(
            F.col("t.source").alias("_source"),
            "source_size",
            "target",
            "_first",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_rate"),
        )
    )

    def copies(offset: Column) -> Column:
        k = F.col("_at") - F.col("_first")
        crossed = F.floor((k + 1) * F.col("_rate") + offset) - F.floor(k * F.col("_rate") + offset)
        return F.least(crossed, F.ceil(F.col("_rate"))).cast("long")

    def offset(draw: int) -> Column:
        """A random number from 0 to 1 for each source."""
        drawn = F.xxhash64(F.lit(seed), F.lit(draw), F.coalesce("_source", F.lit("")))
        return F.pmod(drawn, F.lit(1 << 30)) / (1 << 30)

    known = placed.join(per_source, placed["source"].eqNullSafe(per_source["_source"]))
    # Of a few random offsets, each source keeps the one whose words come nearest to its target.
    drawn = known.groupBy("_source").agg(
        F.first("target").alias("_target"), *[F.sum(copies(offset(i)) * F.col("size")).alias(f"_{i}") for i in range(DRAWS)]
    )
    nearest = F.array_min(
        F.array(*[F.struct(F.abs(F.col(f"_{i}") - F.col("_target")), offset(i).alias("offset")) for i in range(DRAWS)])
    )
    chosen = drawn.select(F.col("_source").alias("_drawn"), nearest["offset"].alias("_offset"))
    return (
        known.join(chosen, known["source"].eqNullSafe(chosen["_drawn"]))
        .withColumn("copies", copies(F.col("_offset")))
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, with the columns of ``docs``.

    Texts are not sorted: only ids and sizes are, and the copies are joined back by ``doc_id``.
    Rows that share a ``doc_id`` are each taken as often as the one of them taken most.
    """
    copies = mix_sources(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    copies = copies.withColumnRenamed("doc_id", "_id")
    return (
        docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
        .select(*[docs[c] for c in docs.columns])
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by source, in words."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("copies", "source")
