"""Queries that run each corpus operator on a full table from a Parquet data directory.

The queries return digests and counts, which are small enough to store and compare between runs. The
underlying operators return the full texts, spans and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.decontamination import mark_contamination
from chartlake.llm.jaccard import find_near_duplicate_groups
from chartlake.llm.neighbours import find_nearest_neighbours
from chartlake.llm.packing import pack
from chartlake.llm.pieces import tokenize_into_pieces
from chartlake.llm.pseudonyms import pseudonymize
from chartlake.llm.quality import fit_quality_model, score_quality
from chartlake.llm.repeats import remove_repeated_spans
from chartlake.llm.secret_candidates import KINDS
from chartlake.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    generate_weak_labels,
)
from chartlake.llm.tables import read_table
from chartlake.llm.token_counts import count_tokens
from chartlake.llm.url_filter import Rule, classify_urls, is_junk_page

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Spark redacts config values from its logs when the key contains "secret". The trial key is
# public, so anyone can reverse the pseudonyms it produces.
PSEUDONYM_KEY_SETTING = "spark.chartlake.pseudonym.secret"
TRIAL_PSEUDONYM_KEY = "public key for trial runs only"


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into 4,096-token sequences, splitting only those that exceed the limit."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from the benchmark."""
    docs = read_table(spark, data_dir, "documents")
    return mark_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, quantized to 1/64."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(64 * value))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", F.transform("embedding", quantize))
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document using rules and a model trained on the same corpus.

    Rule-based spans cover the full match, so an assignment's span starts at the variable name.
    """

    def to_sortable_struct(span: Column) -> Column:
        kind = span["kind"]
        start = span["match_start"]
        end = span["end"]
        entry = F.concat_ws(":", kind, start, end).alias("entry")
        return F.struct(start, F.array_position(F.lit(list(KINDS)), kind), end, entry)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["entry"], ","
        )

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    docs = read_table(spark, data_dir, "documents")
    rule_spans = F.filter("secrets", lambda span: span["kind"] != "model")
    return find_secrets(docs, fit_secret_model(generate_weak_labels(docs))).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans("model"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words found in an earlier document and hash the remaining text."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_words=50
    ).select(
        "doc_id",
        "n_words",
        F.expr("aggregate(removed, 0L, (n, span) -> n + span.end - span.start)").alias(
            "n_removed"
        ),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in all documents using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_PSEUDONYM_KEY).encode()
    pseudonymized = pseudonymize(read_table(spark, data_dir, "documents"), key)
    return pseudonymized.select(
        "doc_id", "text", F.size("pii").cast("bigint").alias("n_pii"), "pii"
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, broken down by the lead section and each subsequent line."""

    def sum_sections(field: str, name: str | None = None) -> Column:
        sections = (
            F.filter("sections", lambda s: s["name"] == name)
            if name
            else F.col("sections")
        )
        return F.aggregate(
            sections[field], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, _tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id",
        "n_tokens",
        sum_sections("n_tokens", "lead").alias("n_lead"),
        sum_sections("n_tokens", "body").alias("n_body"),
        sum_sections("n_crossing").alias("n_crossing"),
        "sections",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), words=5, percent=80
    )


def url_template_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its path template's junk rate."""
    pages = read_table(spark, data_dir, "pages")
    classified = classify_urls(pages, URL_RULES, is_junk_page(F.col("html")))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def quality_co_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with co-trained text and metadata classifiers."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", "quality_score", "keep", "content_score", "metadata_score"
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's sequence assignment, with a checksum replacing its token ids."""
    tokenizer_path = _tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def _tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
