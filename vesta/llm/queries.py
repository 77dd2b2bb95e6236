"""The text operators applied to a folder of tables.

Every function takes ``(spark, tables_dir)`` and runs over whole tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.llm.boilerplate import drop_boilerplate
from vesta.llm.common import fold, read_table, stored
from vesta.llm.contamination import contaminated_documents
from vesta.llm.embeddings import link_vectors
from vesta.llm.language import fit_languages, identify_languages
from vesta.llm.language_model import score_texts
from vesta.llm.mixing import mix_sources
from vesta.llm.near_duplicates import join_similar
from vesta.llm.quality import fit_quality, score_quality
from vesta.llm.secret_scan import BASE_RULES, find_secrets
from vesta.llm.substrings import drop_repeated_passages
from vesta.llm.urls import judge_urls
from vesta.llm.vector_codes import LARGEST, encode_vectors, fit_codebooks


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents against benchmark items: words hit, items found and the verdict."""
    found = contaminated_documents(read_table(spark, tables_dir, "documents"),
                                   read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return judge_urls(read_table(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document loses to passages that earlier documents hold."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    seen = fold("doc_id", 5) != 0
    model = fit_quality(docs.where(seen), labels.where(seen))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of equal texts, number of similar documents, and group."""
    return join_similar(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where((fold("doc_id", 5) != 0) & F.col("lang").isNotNull()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of near-equal embeddings."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, fold("doc_id", 7) != 2).select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score", "bits_per_byte")


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "source", "n_lines", "n_dropped", "text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix of sources takes from every document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen-byte code of every embedding, its error, and a digest of the codebooks."""
    vectors = read_table(spark, tables_dir, "embeddings")
    books = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel())).encode()).hexdigest()
    coded = stored(encode_vectors(vectors, books))
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LARGEST)).cast("long")
    errors = coded.groupBy("label").agg(total.alias("label_error"))
    digits = F.transform("code", lambda index: F.lower(F.lpad(F.hex(index), 2, "0")))
    return (coded.alias("v").join(errors.alias("e"), F.expr("v.label <=> e.label"))
            .select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the base kinds, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(wanted: list[str]) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(wanted))

    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(of(kinds)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
