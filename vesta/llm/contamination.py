"""Benchmark decontamination with a distributed positional inverted index.

The index holds one posting (term, document, position) for every training word that a
benchmark uses. A benchmark window can only occur where its rarest terms stand at the
right distance, so only the posting lists of each window's two rarest terms are read:
position less offset gives the place at which the item would start, and places that both
lists name are compared word by word with the document. Everything is DataFrame work.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesta.llm.common import stored

_GAPS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_FROM, _TO = _GAPS + string.ascii_uppercase, " " * len(_GAPS) + string.ascii_lowercase


def words_of(text: str | Column) -> Column:
    """Runs of a-z, 0-9 and non-ASCII characters, A-Z lower-cased; none for null."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, _FROM, _TO), " "), ""),
                      F.array().cast("array<string>"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Stored postings ``(term, doc_id, pos)`` of the given ``terms(term)`` in ``docs``."""
    placed = docs.select("doc_id", F.posexplode(words_of("text")).alias("pos", "term"))
    return stored(placed.join(terms, "term").select("term", "doc_id", "pos"))


def read_items(benchmark: DataFrame) -> DataFrame:
    """Distinct benchmark items that have words: ``item``, ``item_id``, ``words``."""
    items = benchmark.select("item_id", words_of("text").alias("words")).where(F.size("words") > 0)
    return stored(items.distinct().select(F.xxhash64("item_id", "words").alias("item"), "*"))


def _item_terms(items: DataFrame) -> DataFrame:
    return items.select("item", F.size("words").alias("length"),
                        F.posexplode("words").alias("offset", "term"))


def rare_terms(items: DataFrame, index: DataFrame, window: int, lists: int = 2) -> DataFrame:
    """``(item, offset, term, need)``: the ``lists`` rarest places of every window.

    ``need`` is how many of them an occurrence shows at least.
    """
    count = index.groupBy("term").agg(F.count("*").alias("postings"))
    placed = _item_terms(items).join(count, "term", "left").fillna(0, ["postings"])
    first = F.explode(F.sequence(F.greatest(F.lit(0), F.col("offset") - window + 1), F.greatest(
        F.lit(0), F.least(F.col("offset"), F.col("length") - window))))
    rarity = Window.partitionBy("item", "first").orderBy("postings", "offset")
    return (placed.withColumn("first", first).withColumn("rank", F.row_number().over(rarity))
            .where(F.col("rank") <= lists)
            .select("item", "offset", "term", F.least("length", F.lit(lists)).alias("need")).distinct())


def find_phrases(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Exact occurrences of benchmark windows in every document.

    A window is ``window`` consecutive words of an item; a shorter item is one window.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``hits`` (distinct word
    positions inside any occurrence) and ``items`` (distinct ids, as text, of the items
    that occur, sorted). A null text has no words; items without words are passed over;
    an item given twice counts once. Other columns are ignored.
    """
    items = read_items(benchmark)
    index = build_index(docs, stored(_item_terms(items).select("term").distinct()))
    rare = stored(rare_terms(items, index, window))
    places = (index.join(rare, "term").groupBy("doc_id", "item", "need", (F.col("pos") - F.col("offset"))
                                               .alias("start"))
              .agg(F.count("*").alias("found")).where("found >= need"))
    places = stored(places.join(items, "item").groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "start", "words")).alias("places")))

    def covered(place: Column) -> Column:
        """Positions in the document that windows of the item cover, from its start on."""
        start, phrase = place["start"], place["words"]
        length = F.least(F.lit(window), F.size(phrase))
        whole = F.filter(
            F.sequence(F.lit(0), F.size(phrase) - length),
            lambda at: (start + at >= 0) & (F.slice("words", F.greatest(F.lit(1), start + at + 1), length)
                                            == F.slice(phrase, at + 1, length)))
        return F.flatten(F.transform(whole, lambda at: F.sequence(start + at, start + at + length - 1)))

    found = F.filter(F.transform("places", lambda p: F.struct(
        p["item_id"].cast("string").alias("item"), covered(p).alias("at"))), lambda p: F.size(p["at"]) > 0)
    none = F.array()
    return (docs.select("doc_id", "text").hint("merge").join(places, "doc_id", "left")
            .withColumn("words", words_of("text"))
            .select("doc_id", F.size("words").alias("n_words"),
                    F.when(F.col("places").isNotNull(), found).alias("found"))
            .select("doc_id", F.col("n_words").cast("long"),
                    F.coalesce(F.array_distinct(F.flatten("found.at")), none.cast("array<int>")).alias("hits"),
                    F.coalesce(F.array_sort(F.array_distinct("found.item")), none.cast("array<string>"))
                    .alias("items")))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``find_phrases`` with ``contaminated``: at least a twentieth of the words are hit."""
    n_hit = F.size("hits")
    return find_phrases(docs, benchmark, window).withColumn(
        "contaminated", (n_hit > 0) & (20 * n_hit >= F.col("n_words")))


def find_near(docs: DataFrame, benchmark: DataFrame, slack: int = 3) -> DataFrame:
    """Places where all words of an item stand close together, in any order.

    For short items such as names and questions. Returns ``doc_id``, ``item_id`` and
    ``pos``, a posting of the item's rarest term with every other term of the item at most
    (item length + ``slack``) words away. Postings are met only inside a document.
    """
    items = read_items(benchmark)
    terms = stored(_item_terms(items).select("item", "length", "term").distinct())
    index = build_index(docs, stored(terms.select("term").distinct()))
    count = index.groupBy("term").agg(F.count("*").alias("postings"))
    rarest = (terms.join(count, "term").groupBy("item", "length").agg(
        F.min(F.struct("postings", "term"))["term"].alias("term"), F.count("*").alias("present"))
        .join(terms.groupBy("item").agg(F.count("*").alias("kinds")), "item").where("present = kinds"))
    centre = index.join(rarest, "term").select("doc_id", "item", "length", "kinds", F.col("pos").alias("at"))
    around = index.join(terms.select("item", "term"), "term")
    near = (centre.join(around, ["doc_id", "item"])
            .where(F.abs(F.col("pos") - F.col("at")) <= F.col("length") + slack)
            .groupBy("doc_id", "item", "at", "kinds").agg(F.count_distinct("term").alias("met"))
            .where("met = kinds"))
    return near.join(items, "item").select("doc_id", "item_id", F.col("at").alias("pos"))
