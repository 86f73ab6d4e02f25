"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a budget of words.  Whole epochs of a source come first; what is left of its budget is filled by
weighted sampling without replacement: each document draws the key ``-ln(u) / weight`` and documents are taken in
the order of their keys until the words run out.  The order is cut into ranges of keys, so that even a source with
most of the documents is sorted and summed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in the order of their names, repeated.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
# Words of the mix as a share of all words, and how often a source may be repeated at most.
MIX_SHARE = 1.5
MOST_EPOCHS = 2.0
# Ranges that the keys of a source are cut into.
KEY_RANGES = 2048


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add each source's ``target`` to rows of (``source``, ``source_size``).

    The mix is shared out by weight.  A source never gets more than ``MOST_EPOCHS`` times its size; what it leaves
    goes to the others by weight.  With sources ordered by size against weight, those that are full come first, so
    one running sum finds the level ``words per weight`` at which all others stand.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS) + 1).cast("int"))
    most = MOST_EPOCHS * F.col("source_size")
    order = everything.orderBy("full_at", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = MIX_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", left / others)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame, quality: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text", source: str = "source", carry: list[str] | None = None
) -> DataFrame:
    """What the mix takes of each document.

    ``quality`` has weights by document (``doc_id``, ``weight``, at most one row per id); a document weighs 1 if its
    weight is absent, NULL or not positive.  Columns: ``document`` (a struct of the columns in ``carry``, all by
    default), ``size`` (words; 0 for NULL texts), ``source_size``, ``target`` (both of its source; a NULL source is
    one of its own, ordered last) and ``taken``: words the mix takes, repeats counted.  The document at which a
    budget ends is taken in part.  Draws depend on id and text only, so that a second run takes the same; repeated
    rows are interchangeable.  Empty tables give no rows.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(doc_id), F.col(text)), 12) + 0.5) / F.lit(float(2**52))
    sized = docs.select(
        F.struct(*(carry or docs.columns)).alias("document"),
        F.col(doc_id).alias("id"),
        F.col(source).isNull().alias("unknown"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name"),
        word_count(F.col(text)).alias("size"),
        (-F.log(draw)).alias("key"),
    )
    if quality is not None:
        weights = quality.select(F.col("doc_id").alias("id"), F.when(F.col("weight") > 0, F.col("weight").cast("double")).alias("weight"))
        sized = sized.join(weights, "id", "left").withColumn("key", F.col("key") / F.coalesce("weight", F.lit(1.0)))
    keyed = sized.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES).cast("int"))

    ranges = keyed.groupBy("unknown", "name", "range").agg(F.sum("size").alias("words"))
    own = Window.partitionBy("unknown", "name")
    sizes = ranges.groupBy("unknown", "name").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes.select(F.when(~F.col("unknown"), F.col("name")).alias("source"), "source_size"))
    targets = targets.select(F.col("source").isNull().alias("unknown"), F.coalesce("source", F.lit("")).alias("name"), "source_size", "target")
    earlier = ranges.withColumn("earlier", F.sum("words").over(own.orderBy("range")) - F.col("words")).drop("words")

    within = Window.partitionBy("unknown", "name", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    left = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    before = F.col("earlier") + F.col("so_far") - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), left - before))
    return (
        keyed.withColumn("so_far", F.sum("size").over(within))
        .join(earlier.join(targets, ["unknown", "name"]), ["unknown", "name", "range"])
        .select("document", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"))
    )


def label_weights(labels: DataFrame) -> DataFrame:
    """Quality weights by document: 2 if it is labelled good, 0.5 if bad, in between for mixed labels."""
    return labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.pow(F.lit(2.0), 2 * F.avg("quality") - 1).alias("weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes of every stored document, favouring those labelled good."""
    docs = read_table(spark, folder, "documents")
    mix = mix_sources(docs, label_weights(read_table(spark, folder, "labels")), carry=["doc_id"])
    return mix.select("document.doc_id", "size", "source_size", "target", "taken")
