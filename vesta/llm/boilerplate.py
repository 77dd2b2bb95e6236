"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesta.llm.common import stored


def _line_code(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _codes_of(line: Column) -> Column:
    """A line's code, and those of its two halves: a line with one changed word keeps one half."""
    words = F.split(F.trim(line), " +")
    half = F.ceil(F.size(words) / 2).cast("int")
    rest = F.slice(words, half + 1, F.size(words))
    return F.struct(_line_code(line).alias("code"), F.xxhash64(F.slice(words, 1, half)).alias("first"),
                    F.when(F.size(rest) > 0, F.xxhash64(rest)).alias("second"))


def boilerplate_lines(docs: DataFrame, host: str, ratio: float, least_pages: int) -> DataFrame:
    """``(host, codes)``: hashes of the lines on more than ``ratio`` of a host's pages.

    Copies and slightly changed versions of a page must not make its text boilerplate. So
    lines are counted twice: first on all pages, then on those with text of their own, where
    most of the lines that are not frequent also differ from every frequent one by more than
    a word. Equal pages count once. A host has at most (mean lines per page / ``ratio``) such
    lines.
    """
    lines = F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _codes_of))
    pages = stored(docs.select(F.col(host).alias("host"), lines.alias("lines")).distinct())

    def frequent(pages: DataFrame) -> DataFrame:
        held = (pages.select("host", F.explode("lines").alias("line"))
                .groupBy("host", "line").agg(F.count("*").alias("held")))
        totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
        return stored(held.where(F.col("held") >= least_pages).alias("l")
                      .join(totals.alias("t"), F.expr("l.host <=> t.host"))
                      .where(F.col("held") > ratio * F.col("pages"))
                      .groupBy("l.host").agg(F.collect_set("line").alias("frequent")))

    first = frequent(pages).select(
        F.col("host").alias("site"), F.col("frequent.code").alias("codes"),
        F.array_compact(F.array_union("frequent.first", "frequent.second")).alias("halves"))
    own = F.filter("lines", lambda x: ~F.array_contains("codes", x.code))
    new = F.filter(own, lambda x: ~F.array_contains("halves", x.first)
                   & ~F.coalesce(F.array_contains("halves", x.second), F.lit(False)))
    told_apart = (pages.join(first, F.expr("host <=> site"), "left")
                  .where(F.col("codes").isNull() | (2 * F.size(new) > F.size(own))))
    return frequent(told_apart.select("host", "lines")).select("host", F.col("frequent.code").alias("codes"))


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = 0.02,
                     least_pages: int = 3) -> DataFrame:
    """``docs`` without the lines that exceed the boilerplate ratio of their host.

    Lines are compared trimmed; blank lines stay. All columns and rows are kept and two are
    added, or replaced: ``n_lines`` and ``n_dropped``. Rows without a host form a host of their
    own. A null text stays null with 0 lines; one that consists of such lines only gets empty.
    """
    found = boilerplate_lines(docs, host, ratio, least_pages)
    plain = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*plain).alias("row"))
    text = F.col("row").getField("text")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("codes", _line_code(x)))
    cleaned = F.when(F.col("codes").isNull(), text).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(F.col("codes").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    return (rows.join(found, F.col("row").getField(host).eqNullSafe(F.col("host")), "left")
            .select("row", cleaned.alias("cleaned"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                    F.when(text.isNull(), 0).otherwise(dropped).alias("n_dropped"))
            .select(*[(F.col("cleaned") if c == "text" else F.col("row").getField(c)).alias(c) for c in plain],
                    "n_lines", "n_dropped"))
