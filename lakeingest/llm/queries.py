"""The corpus queries: each applies one operator to its whole table, with production settings.

Every query reads ``documents``, ``pages`` or ``embeddings`` below ``root`` and returns one row per input row (or per
piece or match) with ids and digests; the operators themselves return texts, ids and spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeingest.sources.tables import read_table

from .host_rules import filter_by_host
from .language_id import identify_language, train_language_model
from .minhash import near_duplicates
from .mixing import mix_sources
from .packing import pack_documents, tokenizer_file
from .personal_data import find_personal_data, train_entity_field
from .repeats import remove_repeats
from .template_html import extract_main_text
from .top_search import top_matches
from .url_filter import filter_urls
from .vector_neighbors import forest_neighbors

#: Sites and sections that are always crawled or never; the longest entry that fits a URL decides.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Shares of the training mixture: the largest source is held to 6 of 26 blocks, every other named one has 1.
SOURCE_WEIGHTS = {"src0": 6} | {f"src{i}": 1 for i in range(1, 20)}


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be crawled, by rule or else by language-model ratio."""
    return filter_urls(read_table(spark, root, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every tokenised document lies in training sequences of 4,096 ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, without its site's template."""
    return extract_main_text(read_table(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, by a model that never saw the fifth of the documents marked ``held_out``."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "language.*")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = read_table(spark, root, "documents")
    return find_personal_data(docs, train_entity_field(docs))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near-duplicates of the same label and the group they form."""
    return forest_neighbors(read_table(spark, root, "embeddings"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner-product matches among all embeddings for every 20th id."""
    vectors = read_table(spark, root, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 20 = 0"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in a mixture with fixed source weights."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, SOURCE_WEIGHTS).select("doc_id", "source", "mix.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near-copies it belongs to, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once in the corpus."""
    cut = remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document's words and lines, and whether it and its source are good enough to keep."""
    judged = filter_by_host(read_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
