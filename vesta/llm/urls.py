"""URL filter: site rules first, a character language-model ratio for the rest.

Two variable-order Markov models over characters, one of accepted and one of rejected
URLs, are fitted on the URLs that the rules decide. Order-k estimates back off to order
k - 1 with Witten-Bell weights. A URL's score is the difference of the two models'
log-likelihoods per character; the decision threshold is calibrated on a fifth of the
rule-decided addresses, which the models do not see on any page. Everything runs as DataFrame aggregates
and joins on distinct character runs, which are far fewer than characters.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesta.llm.common import stored

#: (host, path, verdict): a rule holds for its host and every subdomain of it.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
ADDRESS = r"://([^/?#]*)([^?#]*)"
START, END = "\u0002", "\u0003"


def _rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) \
            & F.col("path").startswith(path)
        name = F.when(fits, F.lit(host + path)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def _runs(order: int) -> Column:
    """Every character of the address with the ``order`` characters before it."""
    chars = F.split(F.concat(F.lit(START * order), F.col("host"), F.col("path"), F.lit(END)), "")
    return F.transform(F.sequence(F.lit(1), F.size(chars) - order),
                       lambda i: F.array_join(F.slice(chars, i, order + 1), ""))


def _ratios(runs: DataFrame, order: int) -> DataFrame:
    """``(run, ratio)``: log P(last character | the ones before), accepted less rejected."""
    sides = ("good", "bad")
    model = None
    for k in range(order + 1):
        counts = runs.groupBy(F.expr(f"right(run, {k + 1})").alias("run")).agg(
            *[F.sum(s).alias(s) for s in sides])
        context = counts.groupBy(F.expr(f"left(run, {k})").alias("context")).agg(
            *[F.sum(s).alias(f"{s}_all") for s in sides],
            *[F.count_if(F.col(s) > 0).alias(f"{s}_kinds") for s in sides])
        level = counts.withColumn("context", F.expr(f"left(run, {k})")).join(context, "context")
        if model is None:
            level = level.select("*", *[F.lit(1 / 256).alias(f"{s}_lower") for s in sides])
        else:
            lower = model.select(F.col("run").alias("shorter"),
                                 *[F.col(f"{s}_p").alias(f"{s}_lower") for s in sides])
            level = level.withColumn("shorter", F.expr(f"right(run, {k})")).join(lower, "shorter")
        model = stored(level.select("run", *[
            ((F.col(s) + (F.col(f"{s}_kinds") + 1) * F.col(f"{s}_lower"))
             / (F.col(f"{s}_all") + F.col(f"{s}_kinds") + 1)).alias(f"{s}_p") for s in sides]))
    return model.select("run", (F.log("good_p") - F.log("bad_p")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               order: int = 4) -> DataFrame:
    """Verdict for every row of ``pages(page_id, url)``.

    Returns ``page_id``, ``host`` (A-Z lower-cased), ``path``, ``rule`` (the longest that
    fits, else null), ``verdict`` (``allow`` or ``block``) and ``score`` (log-likelihood
    difference per character less the threshold; at least 0 allows). A null url, or one
    without ``://``, has an empty host and path and is judged by the models, as is every
    url when no rule-decided one exists; all scores are then equal and allow. Rows with the
    same id are judged one by one. Other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    rows = (pages.select("page_id", F.translate(F.regexp_extract(url, ADDRESS, 1),
                                                string.ascii_uppercase, string.ascii_lowercase)
                         .alias("host"), F.regexp_extract(url, ADDRESS, 2).alias("path")))
    name, verdict = _rule(rules)
    rows = rows.withColumns({"rule": name, "ruled": verdict})
    held = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    addresses = stored(rows.groupBy("host", "path", "ruled").agg(F.count("*").alias("pages")).select(
        "host", "path", "ruled", F.when(held, 0).otherwise(F.col("pages")).alias("seen"),
        F.when(held, F.col("pages")).otherwise(0).alias("unseen")))

    def learned(side: str) -> Column:
        return F.sum(F.when(F.col("ruled") == side, F.col("seen")).otherwise(0))

    runs = stored(addresses.select("ruled", "seen", F.explode(_runs(order)).alias("run"))
                  .groupBy("run").agg(learned("allow").alias("good"), learned("block").alias("bad")))
    scores = (addresses.select("host", "path", "ruled", "unseen", F.explode(_runs(order)).alias("run"))
              .join(_ratios(runs, order), "run").groupBy("host", "path", "ruled", "unseen")
              .agg(F.avg("ratio").alias("raw")))
    scores = stored(scores)
    spread = {r["ruled"]: r for r in scores.where("ruled IS NOT NULL AND unseen > 0").groupBy("ruled")
              .agg(F.avg("raw").alias("mean"), F.stddev_pop("raw").alias("sd")).collect()}
    threshold = 0.0
    if len(spread) == 2:
        good, bad = spread["allow"], spread["block"]
        wide = good["sd"] + bad["sd"]
        threshold = ((good["mean"] * bad["sd"] + bad["mean"] * good["sd"]) / wide if wide
                     else math.fsum((good["mean"], bad["mean"])) / 2)
    judged = rows.join(scores.select("host", "path", (F.col("raw") - threshold).alias("score")),
                       ["host", "path"])
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "ruled", F.when(F.col("score") >= 0, "allow").otherwise("block")).alias("verdict"), "score")
