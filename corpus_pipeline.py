"""From raw documents to a training mix, one stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one before kept.
Its result is written as Parquet and reread, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.llm.boilerplate import drop_boilerplate
from vesta.llm.common import read_table, stored
from vesta.llm.contamination import contaminated_documents
from vesta.llm.language import fit_languages, identify_languages
from vesta.llm.mixing import take_mix
from vesta.llm.near_duplicates import keep_one_of_each


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter; fill ``lang`` where it is null and can be learned."""
    model = fit_languages(docs.where("lang IS NOT NULL"))
    judged = identify_languages(docs.where(F.rlike("text", F.lit(r"\p{L}"))), model)
    learned = F.col("lang_pred") if model.families else F.lit(None)
    return judged.withColumn("lang", F.coalesce("lang", learned)).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that a source repeats on many pages; ``n_chars`` follows the text."""
    cleaned = drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        .select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = contaminated_documents(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti") \
        .select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take sources by weight; ``copy`` numbers the repeats of a document."""
    return take_mix(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
