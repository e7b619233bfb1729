"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import markup, tables
from orderloom.llm.columns import text_or_empty, word_count
from orderloom.llm.exact_dedup import mark_exact_duplicates
from orderloom.llm.jaccard_join import SimilarityConfig, similarity_components
from orderloom.llm.language_id import identify_languages
from orderloom.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from orderloom.llm.mixing import MixtureConfig, mix_sources
from orderloom.llm.packing import PackingRules, pack_documents
from orderloom.llm.pseudonyms import pseudonymize
from orderloom.llm.search import quantize, search_top_k
from orderloom.llm.secret_scan import RULES, scan_secrets
from orderloom.llm.trigram_model import train_trigram_model
from orderloom.llm.warc_files import read_archives, write_archives
from orderloom.llm.warc_pages import list_records, pages_to_chunks
from orderloom.scratch import output_path

TRAINING_MIX = MixtureConfig(entropy=0.98, max_epochs=2.0, corpus_share=1.0)
SEQUENCE_RULES = PackingRules(capacity=2048, max_sources=4)

# Spark redacts config keys containing "secret" when it logs its configuration.
PSEUDONYM_KEY_SETTING = "spark.orderloom.pseudonymSecret"
_PUBLIC_DEMO_KEY = "public trial key"

_log = logging.getLogger(__name__)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents into a training mix with flattened source weights, one row per sample."""
    mixed = mix_sources(tables.documents(spark, data_dir), TRAINING_MIX)
    n_tokens = word_count(text_or_empty("text")).alias("n_tokens")
    return mixed.select(
        "doc_id", "source", n_tokens, "epoch", "weight", "block_order", "document_order"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product."""
    vectors = tables.embeddings(spark, data_dir).select(
        F.col("vec_id").alias("id"), quantize(F.col("embedding"), 256).alias("vector")
    )
    neighbors = search_top_k(
        vectors, vectors.filter(F.col("id") % 50 == 0), 5, exclude_own=True
    )
    return neighbors.withColumnRenamed("id", "vec_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document id and size of each document's exact-duplicate group."""
    docs = tables.documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(text_or_empty("text"), 256)
    )
    marked = mark_exact_duplicates(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the personal numbers, dates and addresses in each document.

    Set ``spark.orderloom.pseudonymSecret``. Without it, anyone can reverse the pseudonymization.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set: using a public key, for trials only.", PSEUDONYM_KEY_SETTING
        )
    pseudonymized = pseudonymize(
        tables.documents(spark, data_dir), key or _PUBLIC_DEMO_KEY
    )
    n_replaced = F.size("pseudonyms").cast("long").alias("n_replaced")
    return pseudonymized.select("doc_id", "text", n_replaced, "pseudonyms")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences, placing duplicates in separate sequences."""
    pieces = pack_documents(tables.documents(spark, data_dir), SEQUENCE_RULES)
    return pieces.withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of four-word shingles, with a threshold of 0.85."""
    docs = tables.documents(spark, data_dir)
    components = similarity_components(docs, SimilarityConfig(width=4, threshold=0.85))
    return components.withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of the matches and all secret spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(tables.documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"),
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page, keyed by ``doc_id`` or ``page_id``.

    The text model is trained on labeled documents. Pages also use their declared language and URL
    host as signals; documents use their source in place of a host.
    """
    docs = tables.documents(spark, data_dir)
    null_id = F.lit(None).cast("long")
    doc_inputs = docs.select(
        F.struct("doc_id", null_id.alias("page_id")).alias("ids"),
        "text",
        F.col("source").alias("host"),
    )
    page_inputs = tables.pages(spark, data_dir).select(
        F.struct(null_id.alias("doc_id"), "page_id").alias("ids"),
        markup.extract_visible_text(F.col("html")).alias("text"),
        markup.extract_host(F.col("url")).alias("host"),
        markup.extract_declared_language(F.col("html")).alias("declared"),
    )
    predictions = identify_languages(
        doc_inputs.unionByName(page_inputs, allowMissingColumns=True),
        train_trigram_model(docs),
        id_col="ids",
        host_col="host",
        declared_col="declared",
    )
    return predictions.select("id.*", *predictions.columns[1:])


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents and summarize each cleaned text."""
    docs = tables.documents(spark, data_dir)
    cleaned = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_length=40, min_documents=5)
    )
    kept_sha256 = F.sha2(text_or_empty("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    archive_dir = output_path(spark, "archives")
    write_archives(
        pages_to_chunks(tables.pages(spark, data_dir)), archive_dir, in_order=True
    )
    records = list_records(read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
