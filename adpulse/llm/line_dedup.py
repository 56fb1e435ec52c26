"""Removal of passages that many documents share.

A text is cut into chunks of lines that overlap: from each line on, as many lines
as it takes to reach the least length of a passage, and the same backward from
each line. Where a chunk ends depends on its own lines alone, so a passage has the
same chunks whatever surrounds it. A chunk's key is a hash that rolls over the
hashes of its lines. Chunks that an earlier document has too are joined to runs,
compared with their source byte by byte, and removed.

Lines without a word are left out of chunks; they go only from within a passage,
so the paragraph breaks around it stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.session import work_dir
from adpulse.sources.tables import table_path

MIN_WORDS = 50  # in a passage that is removed
_WORD = r"[^\x20\x09-\x0D]+"
_ROW = ["doc_id", "text_hash"]


def line_chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All chunks of the texts of `docs` (doc_id, text): `chunk`, the hash of its
    lines, with the number of its first and last line, once among all lines
    (`pos`, `end`) and once among those with words (`nth`, `last`)."""
    lines = (docs.filter(F.col("text").isNotNull())
             .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select(*_ROW, "pos", F.xxhash64("line").alias("hash"), F.regexp_count("line", F.lit(_WORD)).cast("long").alias("words"))
             .filter("words > 0").repartition(*_ROW).dropDuplicates([*_ROW, "pos"]))
    text = Window.partitionBy(*_ROW)
    lines = (lines.withColumn("nth", F.row_number().over(text.orderBy("pos")))
             .withColumn("through", F.sum("words").over(text.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("before", F.col("through") - F.col("words")))
    # Lines before which the chunk is still too short.
    onward = text.orderBy("before").rangeBetween(0, min_words - 1)
    back = text.orderBy("through").rangeBetween(1 - min_words, 0)

    def chunk(frame: Window) -> Column:
        return F.struct(F.xxhash64(F.collect_list("hash").over(frame)).alias("chunk"), F.min("pos").over(frame).alias("pos"),
                        F.max("pos").over(frame).alias("end"), F.min("nth").over(frame).alias("nth"),
                        F.max("nth").over(frame).alias("last"), F.sum("words").over(frame).alias("size"))

    lines = lines.withColumn("onward", chunk(onward)).withColumn("back", chunk(back))
    # A backward chunk that is long enough only with its last line is an onward one too.
    chunks = F.array_compact(F.array(F.when(F.col("onward.size") >= min_words, F.col("onward")),
                                     F.when(F.col("back.size") - F.col("words") >= min_words, F.col("back"))))
    return lines.select(*_ROW, F.explode(chunks).alias("c")).select(*_ROW, "c.chunk", "c.pos", "c.end", "c.nth", "c.last")


def _after_source(doc_id: str, text_hash: str) -> Column:
    """Whether a document comes after that of `source`: by id, then those without an id by text."""
    no_id = F.col(doc_id).isNull()
    return (F.when(F.col("source.no_id"), no_id & (F.col(text_hash) > F.col("source.text_hash")))
            .otherwise(no_id | (F.col(doc_id) > F.col("source.doc_id"))))


def _row_key(doc_id: str, text_hash: str) -> Column:
    """Names a row of the documents. It is never null, so rows without an id are found too."""
    return F.concat_ws(":", F.col(doc_id), F.col(text_hash))


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages (row, pos, end) that by hash an earlier document has too, in its
    lines (source_row, source_pos, source_end). Each is one run of lines there."""
    chunks = line_chunks(docs, min_words).checkpoint()
    document = [F.col("doc_id").isNull().alias("no_id"), *map(F.col, _ROW)]
    known = (chunks.groupBy("chunk").agg(F.min(F.struct(*document, "nth", "pos", "end")).alias("source"),
                                         F.max(F.struct(*document)).alias("latest"))
             .filter(_after_source("latest.doc_id", "latest.text_hash")).drop("latest"))
    found = chunks.join(known, "chunk").filter(_after_source("doc_id", "text_hash")).select(
        _row_key("doc_id", "text_hash").alias("row"), "pos", "end", "nth", "last",
        _row_key("source.doc_id", "source.text_hash").alias("source_row"), F.col("source.pos").alias("source_pos"),
        F.col("source.end").alias("source_end"), (F.col("nth") - F.col("source.nth")).alias("shift"))
    # Chunks that touch here and are as far apart in the source make one passage.
    aligned = Window.partitionBy("row", "source_row", "shift").orderBy("nth", "last")
    reached = F.max("last").over(aligned.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("nth") <= reached + 1, 0).otherwise(1)
    return (found.withColumn("begins", begins)
            .withColumn("run", F.sum("begins").over(aligned.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row", "source_row", "shift", "run")
            .agg(F.min("pos").alias("pos"), F.max("end").alias("end"),
                 F.min("source_pos").alias("source_pos"), F.max("source_end").alias("source_end"))
            .drop("shift", "run"))


def _same_bytes(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """Those passages (row, pos, end) whose lines equal the source's byte for byte;
    `texts` has (row, text)."""
    source = F.concat_ws(":", "source_row", "source_pos", "source_end")
    wanted = (shared.select("row", "pos", "end", source.alias("source"))
              .unionByName(shared.select(F.col("source_row").alias("row"), F.col("source_pos").alias("pos"),
                                         F.col("source_end").alias("end")).distinct(), allowMissingColumns=True)
              .groupBy("row").agg(F.collect_list(F.struct("pos", "end", "source")).alias("wanted")))
    lines = F.slice(F.col("lines"), F.col("w.pos") + 1, F.col("w.end") - F.col("w.pos") + 1)
    worded = F.filter(lines, lambda line: F.regexp_count(line, F.lit(_WORD)) > 0)
    # Joined from the left, as by the caller, so that Spark shuffles the texts only once.
    passages = (texts.join(wanted, "row", "left").filter(F.col("wanted").isNotNull())
                .select("row", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
                .select("row", "w.*", F.array_join(worded, "\n").alias("passage")))
    sources = passages.filter(F.col("source").isNull()).select(
        F.concat_ws(":", "row", "pos", "end").alias("source"), F.col("passage").alias("source_passage"))
    return (passages.filter(F.col("source").isNotNull()).join(sources, "source")
            .filter(F.col("passage") == F.col("source_passage")).select("row", "pos", "end"))


def remove_shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` without passages of at least `min_words` words, in whole lines, that
    a document with a smaller id has too, line after line. Adds `n_lines` (before)
    and `n_removed`, replacing columns of these names; all other columns stay.

    Null texts stay null. Rows with one doc_id count as one document and don't
    rob each other. Rows without a doc_id come after all others, each different
    text as a document of its own. A text of which nothing is left becomes empty.
    """
    work_dir(docs.sparkSession)  # the chunks are kept in the shared folder
    docs = docs.drop("n_lines", "n_removed")
    # Other columns are numbered on the way, so none can clash with those made here.
    given = {c: "text" if c == "text" else f"given{n}" for n, c in enumerate(docs.columns)}
    rows = docs.select(F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("row"), *(F.col(c).alias(n) for c, n in given.items()))
    shared = shared_passages(docs.select("doc_id", "text"), min_words).checkpoint()
    removed = (_same_bytes(rows, shared).groupBy("row")
               .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("pos", "end")))).alias("removed")))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return rows.join(removed, "row", "left").select(
        *(text.alias(c) if c == "text" else F.col(n).alias(c) for c, n in given.items()),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))


def documents_without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that earlier documents have."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return remove_shared_passages(docs.select("doc_id", "text"))
