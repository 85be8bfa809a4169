"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, root)`` and returns a table that is written as Parquet and read again as the next
stage's ``docs``. All but the last keep the columns of ``documents``. An empty table gives an empty table at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeingest.llm.language_id import identify_language, train_language_model
from lakeingest.llm.minhash import near_duplicates
from lakeingest.llm.mixing import mix_sources
from lakeingest.llm.packing import pack_documents, tokenizer_file
from lakeingest.llm.personal_data import find_personal_data, train_entity_field
from lakeingest.llm.queries import SOURCE_WEIGHTS
from lakeingest.session import Scratch
from lakeingest.sources.tables import read_table


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python 1,000 at a time: Spark's default of 10,000 rows is meant for narrower tables and takes ten times the memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that are null or have no letter, and those unlike every language that the table's labels teach."""
    small_batches(spark)
    verdict = "language_of_" + "_".join(docs.columns)  # clashes with no column of the table
    return identify_language(docs, train_language_model(docs), verdict).where(F.col(verdict)["accepted"]).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of exact and near copies, and all that have no words or no id; of equal rows, one stays."""
    small_batches(spark)
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id"))).select(*docs.columns).dropDuplicates(["doc_id", "text"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind; a null text stays null."""
    small_batches(spark)
    masked = find_personal_data(docs, train_entity_field(docs), mask=True)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def order_by_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents in an order whose every stretch holds the sources at their target weights; a null source is one of the others."""
    return mix_sources(docs, SOURCE_WEIGHTS).orderBy("mix.slot", "mix.start").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the mixture into sequences of 4,096 ids, numbered along it, so that training in their order sees the target weights.

    Files are not read in the order they were written, so the mixture's order is restored first; it depends on the documents alone. It is
    random within each source, so stretches of it serve as groups. A null or empty text is packed as its end id.
    """
    small_batches(spark)
    return pack_documents(order_by_mixture(spark, docs, root), tokenizer_file(), shuffle=False)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("mixture", order_by_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``root``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, root))
    return docs
