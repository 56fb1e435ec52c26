"""Bounded selections of labelled texts, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 40


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, label) of about `max_rows` labelled documents, or of all when fewer.

    Rows are chosen by a hash of their id, so a rerun gets the same ones. They
    come in one partition in hash order: a fit reads them as a stream. Rows
    without a label are left out; a null text counts as empty.
    """
    known = labels.filter(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(_PARTS, int(_PARTS * max_rows / max(1, known.count())))
    order = F.xxhash64("doc_id", F.lit(label))
    chosen = known.filter(F.pmod(order, F.lit(_PARTS)) < share)
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id")  # at most about max_rows pairs of numbers
            .withColumn("order", order).repartition(1).sortWithinPartitions("order", "doc_id", "text", "label")
            .select("text", "label"))
