"""Exact deduplication by content-defined chunk recipes, in DataFrame functions only.

Every text, stripped of white space, is cut into chunks where its own content says so.  A chunk is named by its
digest, and each name is verified once against the chunks' characters.  From then on a document is the ordered list
of its chunk names (its recipe): documents are compared and joined by recipes of a few dozen bytes, and long texts
are not moved again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.text import row_key
from stratum.session import scratch_path
from stratum.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
# A chunk ends at the first character that is no letter, mark or digit after 512 characters, or after 4,096.
CHUNK = r"(?s).{512,4095}?[^\p{L}\p{M}\p{N}]|.{1,4096}"

# The same groups stated in SQL (DuckDB), over ``documents``.
EXACT_DUPLICATES_SQL = """
WITH plain AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept, text_sha256
FROM plain
WINDOW best AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)
"""


def without_white_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def chunks(text: Column) -> Column:
    """The ordered chunks of a text; none for a text without other characters than white space."""
    return F.regexp_extract_all(without_white_space(text), F.lit(CHUNK), F.lit(0))


def verify_chunks(docs: DataFrame, text: str) -> None:
    """Fail if one chunk name stands for two different chunks."""
    clash = (
        docs.select(F.explode(chunks(F.col(text))).alias("chunk"))
        .groupBy(F.sha2("chunk", 256).alias("name"))
        .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        .where("low <> high")
    )
    if not clash.isEmpty():
        raise ValueError("two different chunks have the same SHA-256 digest")


def exact_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its group of equal texts and whether it is the one that stays.

    Texts are equal when they are identical without white space; NULL counts as empty, and all empty texts are one
    group.  Of a group the document with the most characters stays, then the smallest id (NULL ids last); of
    repeated rows one stays.  Other columns of ``docs`` are ignored.  No documents give no rows.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text without white space),
    ``row_key`` (see :func:`stratum.llm.text.row_key`).
    """
    verify_chunks(docs, text)
    path = scratch_path(spark, "recipes")
    docs.select(
        F.col(doc_id).alias("doc_id"),
        F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("n_chars"),
        F.transform(chunks(F.col(text)), lambda c: F.unhex(F.sha2(c, 256))).alias("recipe"),
        F.sha2(without_white_space(F.col(text)), 256).alias("text_sha256"),
        row_key(F.col(doc_id), F.col(text)).alias("row_key"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(f"{path}/documents")
    recipes = spark.read.parquet(f"{path}/documents")
    best = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    recipes.groupBy("recipe").agg(F.count("*").alias("group_size"), F.min(best).alias("best")).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    return recipes.join(groups, "recipe").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the stored documents are exact copies, and which copy stays."""
    return exact_duplicates(spark, read_table(spark, folder, "documents")).drop("row_key")
