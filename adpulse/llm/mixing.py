"""Mixing of sources to target shares by systematic sampling.

Every document of a source has the same expected number of copies. These are
summed up along the source's documents, a random offset is added once, and a
document is taken as often as the sum crosses a whole number at it. Documents
are lined up by size, so the words taken come as near to the target as the
number of documents does.

The running sum isn't made in one task for a source: documents are counted by
source, size class and a hash of the row, the counts are summed up, and positions are
given inside these small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.session import work_dir
from adpulse.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 20
_GROUPS = 64  # least number of hash groups of each source and size class
_ROWS_A_GROUP = 1_000_000  # of all rows; more rows make more groups
_CLASSES = 20  # size classes for each factor of e


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds `target` to a table of (source, source_size).

    Sources in order of code point, null last, weigh `weights` in turn and share
    the sum of all sizes. None gets over `max_copies` times its size; what it
    can't take is shared again by the others. Sorted by the level at which each
    source is full, the first that isn't full tells the level for all that follow.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))  # these windows see one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    shares = sizes.withColumn("weight", weight).withColumn("most", max_copies * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_before = F.coalesce(F.sum("weight").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - before
    shares = shares.withColumn("level", left / (F.sum("weight").over(everything) - weight_before))
    full = F.col("most") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(everything)  # they fall from the first that isn't full
    return (shares.withColumn("target", F.when(full, F.col("most").cast("double")).otherwise(level * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = SEED) -> DataFrame:
    """`docs` (doc_id, source, size and any others) with source_size, target and
    `copies`, how often the mix takes the row; columns of these names are replaced.

    A source without words has target 0 and isn't taken. The same rows give the
    same mix on every run: documents are told apart by all their columns, and
    rows equal in all of them count as rows of their own.
    """
    work_dir(docs.sparkSession)  # the groups are kept in the shared folder
    docs = docs.drop("source_size", "target", "copies")
    # Other columns are numbered on the way, so none can clash with those made here.
    given = {c: c if c in ("source", "size") else f"given{n}" for n, c in enumerate(docs.columns)}
    n_groups = max(_GROUPS, docs.count() // _ROWS_A_GROUP)
    placed = (docs.select(*(F.col(c).alias(n) for c, n in given.items()), F.xxhash64(F.lit(seed), *docs.columns).alias("hash"))
              .withColumn("class", F.floor(F.log(F.col("size") + 1.0) * _CLASSES).cast("int"))
              .withColumn("group", F.pmod("hash", F.lit(n_groups)).cast("int")))
    groups = (placed.groupBy("source", "class", "group")
              .agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("words")).checkpoint())
    targets = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_copies)
    earlier = (Window.partitionBy("source").orderBy("class", "group")
               .rowsBetween(Window.unboundedPreceding, -1))
    plan = groups.withColumn("docs_before", F.coalesce(F.sum("docs").over(earlier), F.lit(0))).alias("g").join(
        targets.alias("t"), F.col("g.source").eqNullSafe(F.col("t.source"))).select(
        F.col("g.source").alias("plan_source"), F.col("class").alias("plan_class"), F.col("group").alias("plan_group"),
        "docs_before", "source_size", "target")
    inside = Window.partitionBy("source", "class", "group").orderBy("size", "hash")
    rows = placed.withColumn("nth", F.row_number().over(inside)).join(
        plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("class") == F.col("plan_class"))
        & (F.col("group") == F.col("plan_group")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # In steps of 1/1024, so that sums of whole copies are exact.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1024)) / 1024
    position = F.col("docs_before") + F.col("nth")
    copies = F.floor(position * expected + offset) - F.floor((position - 1) * expected + offset)
    return rows.select(*(F.col(n).alias(c) for c, n in given.items()), "source_size", "target", copies.cast("int").alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = spark.read.parquet(table_path(root, "documents"))
    mixed = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
