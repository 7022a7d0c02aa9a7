"""Queries that run each operator with its production parameters on a full table from a Parquet data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.columns import is_true
from geomart.llm.exact_dedup import mark_exact_duplicates
from geomart.llm.jaccard_join import cluster_near_duplicates
from geomart.llm.language_id import fit_identifier, identify_languages
from geomart.llm.main_text import extract_main_text, fit_block_classifier
from geomart.llm.mixing import plan_mix
from geomart.llm.packing import pack_pieces
from geomart.llm.pii import detect_pii
from geomart.llm.pii_kinds import PII_KINDS
from geomart.llm.tokens import tokenize_documents, get_tokenizer_path
from geomart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from geomart.llm.warc_reader import assemble_captures, read_records, resolve_revisits
from geomart.llm.warc_writer import write_archives
from geomart.scratch import create_scratch_dir
from geomart.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return is_true(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on 80% and marking the rest ``held_out`` for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    docs = docs.withColumn("held_out", _in_fold(5, 0))
    predictions = identify_languages(
        docs, fit_identifier(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("nearest").alias("lang_pred"),
        "score",
        "cross_entropy",
        "rejected",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of its base spans, and all its spans as a string."""
    spans = F.col("spans")

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_spans(kind_name: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.kind == kind_name))
            .cast("long")
            .alias(f"n_{kind_name}")
        )

    counts = (count_spans(kind.name) for kind in PII_KINDS if kind.base)
    digest = F.sha2(format_spans(F.filter(spans, lambda span: span.base)), 256).alias(
        "base_sha256"
    )
    pii_df = detect_pii(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return pii_df.select("doc_id", *counts, digest, format_spans(spans).alias("spans"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, linking pairs with word 3-gram Jaccard similarity >= 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return cluster_near_duplicates(docs, width=3, threshold=0.9).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels of 75% of the documents, holding out the rest for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(4, 2))
    return fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), labels, TOXICITY_THRESHOLD
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. ``predicted`` uses a global threshold and ``rejected`` a per-language one."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _in_fold(4, 2).alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Assign each document piece to a sequence. Token ids are replaced with a checksum to avoid shuffling them."""
    pieces = tokenize_documents(
        docs, get_tokenizer_path(VOCABULARY_FILE), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with its position in a training sequence."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each capture's metadata using only the archives."""
    archive_dir = f"{create_scratch_dir(spark, 'archives')}/warc"
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    resolved = resolve_revisits(
        assemble_captures(read_records(spark, archive_dir)),
        page_id=F.get("metadata", 0)["fields"]["page-id"].cast("long"),
        payload_bytes=F.col("response.payload_bytes"),
        payload_digest=F.col("response.payload_digest"),
    )
    refers_to = F.when(
        F.col("record_type") == "revisit", F.col("original.page_id")
    ).alias("refers_to")
    return resolved.select(
        "own.page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        refers_to,
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return mark_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix of the same size as the corpus."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )
