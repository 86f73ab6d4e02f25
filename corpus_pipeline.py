"""From raw documents to a training mix: toxic texts, copies and benchmark leaks go, then sources are balanced.

Every stage takes the documents that its predecessor kept and the folder of the stored tables.  :func:`run` writes
what a stage returns before the next one reads it, so a lost executor or a stopped run costs one stage at most.
All stages take NULLs in any column, repeated rows and further columns, and return no rows for none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.decontamination import benchmark_blocks, with_matches
from stratum.llm.exact_dedup import exact_duplicates
from stratum.llm.mixing import label_weights, mix_sources
from stratum.llm.near_dedup import near_duplicates
from stratum.llm.text import keep_rows, row_key
from stratum.llm.toxicity import learn_toxicity, score_toxicity
from stratum.session import scratch_path
from stratum.sources.tables import read_table


def whole(docs: DataFrame) -> DataFrame:
    """Rows as one struct beside their text, so that no column of theirs meets one that an operator adds."""
    return docs.select(F.struct(*docs.columns).alias("document"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score under one half; the model is learned from the labelled documents among them."""
    model = learn_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(whole(docs), model, ["document"]).where("score < 0.5").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return keep_rows(docs, exact_duplicates(spark, docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return keep_rows(docs, near_duplicates(spark, docs).where("kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    for block in benchmark_blocks(read_table(spark, folder, "benchmark")):
        docs = with_matches(whole(docs), block, ["document"]).where(F.size("matches") == 0).select("document.*")
    return docs


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: a row for each time a document is read.

    ``epoch`` counts a document's readings and ``epoch_words`` says how many of its words this one takes: all, but
    for the document at which the budget of its source ends.
    """
    # The mix is worked out on keys and sizes; whole documents are moved once, to meet what is taken of them.
    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "doc_id", "text", "source")
    repeat = lambda order: F.row_number().over(Window.partitionBy("row_key").orderBy(order)).alias("repeat")
    taken = mix_sources(keyed, label_weights(read_table(spark, folder, "labels")), carry=["row_key"]).select("document.row_key", "size", "taken")
    taken = taken.select("row_key", "size", "taken", repeat("taken")).where("taken > 0")
    rows = whole(docs).select("document", row_key(F.col("document.doc_id"), F.col("text")).alias("row_key")).select("document", "row_key", repeat("row_key"))
    epochs = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("epoch")
    read = rows.join(taken, ["row_key", "repeat"]).select("document", "size", "taken", epochs)
    return read.select("document.*", "epoch", F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size")).alias("epoch_words"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the stored documents."""
    docs, path = read_table(spark, folder, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
