"""From raw documents to a training mix, in five stages.

Each stage takes what the one before kept, as a table with the columns of
`documents`, and its decisions take effect: rejected and repeated documents go,
shared passages are cut out, and the last stage repeats documents as the mix asks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.decontamination import find_matches
from adpulse.llm.line_dedup import remove_shared_passages
from adpulse.llm.mixing import mix_sources, word_count
from adpulse.llm.near_duplicates import near_duplicate_classes
from adpulse.llm.quality import fit_quality, judge_quality
from adpulse.session import work_dir
from adpulse.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null texts among them."""
    model = fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return judge_quality(docs.select(COLUMNS), model, "quality").filter("quality.kept").select(COLUMNS)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that another document keeps; a document of nothing else goes."""
    cut = remove_shared_passages(docs.select(COLUMNS))
    emptied = (F.col("n_removed") > 0) & (word_count(F.col("text")) == 0)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cut.filter(~emptied).withColumn("n_chars", n_chars).select(COLUMNS)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates: the first by id, or one
    without an id if the class has no other. Of equal rows one stays."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*COLUMNS).alias("hash"))
    docs = docs.select(*COLUMNS, row.alias("_row"))
    kept = near_duplicate_classes(docs.select(F.col("_row").alias("doc_id"), "text")).filter(F.col("doc_id") == F.col("class_id"))
    return docs.join(kept.select(F.col("doc_id").alias("_row")), "_row", "left_semi").dropDuplicates(["_row"]).select(COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_matches(docs.select(COLUMNS), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return found.filter(F.col("found.n_hit") == 0).select(COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's share asks; `copy`
    numbers the copies of a document from 1."""
    mixed = mix_sources(docs.select(*COLUMNS, word_count(F.col("text")).alias("size")))
    return (mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*COLUMNS, "copy"))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", cut_shared_passages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below `sf_dir`. Each stage's result is a
    table in a new folder below `spark.checkpoint.dir`, so a lost executor costs
    no more than the stage at work."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
