"""Data-quality checks compiled into a single aggregate per table.

A check suite is a list of ``Check`` objects. ``run_checks`` evaluates every
check that can be computed from the table alone in **one** ``agg`` (one scan),
and reference checks with one anti-join each. Each check yields a row
(check, severity, violations, status); status is PASS with no violations, else
WARN for severity WARNING and FAIL otherwise. A check on a missing column fails.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.functions.text import EMAIL_PATTERN

ERROR = "ERROR"
WARNING = "WARNING"


@dataclass
class Check:
    kind: str                       # not_null, unique, regex, range, reference, row_count
    column: str | None = None
    severity: str = ERROR
    pattern: str = EMAIL_PATTERN
    low: float | None = None
    high: float | None = None
    minimum: int = 1
    parent: DataFrame | None = field(default=None, repr=False)
    parent_key: str | None = None
    name: str | None = None

    @property
    def label(self) -> str:
        if self.name:
            return self.name
        return "row_count" if self.kind == "row_count" else f"{self.kind}:{self.column}"


def _violation_expr(chk: Check, columns: set[str]):
    if chk.kind == "row_count":
        return F.when(F.count("*") < chk.minimum, 1).otherwise(0)
    if chk.column not in columns:
        return None
    c = F.col(f"`{chk.column}`")
    if chk.kind == "not_null":
        return F.count_if(c.isNull())
    if chk.kind == "unique":
        return F.count("*") - F.count_distinct(F.struct(c))
    if chk.kind == "regex":
        return F.count_if(c.isNotNull() & ~c.cast("string").rlike(chk.pattern))
    if chk.kind == "range":
        out = F.lit(False)
        if chk.low is not None:
            out = out | (c < F.lit(chk.low))
        if chk.high is not None:
            out = out | (c > F.lit(chk.high))
        return F.count_if(c.isNotNull() & out)
    if chk.kind == "min_count":
        return F.when(F.count("*") < chk.minimum, 1).otherwise(0)
    raise ValueError(f"unknown check kind {chk.kind}")


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Evaluate a suite; returns (check, severity, violations, status) rows."""
    spark = df.sparkSession
    columns = set(df.columns)
    local = [(i, c) for i, c in enumerate(checks) if c.kind != "reference"]
    exprs, missing = [], []
    for i, chk in local:
        e = _violation_expr(chk, columns)
        if e is None:
            missing.append(i)
        else:
            exprs.append(e.cast("bigint").alias(f"c{i}"))
    parts = []
    if exprs:
        agg = df.agg(*exprs)
        present = [(i, checks[i]) for i, _ in local if i not in missing]
        stack = ", ".join(f"{i}, c{i}" for i, _ in present)
        parts.append(agg.selectExpr(f"stack({len(present)}, {stack}) AS (_i, violations)"))
    for i, chk in enumerate(checks):
        if chk.kind != "reference":
            continue
        if chk.column not in columns:
            missing.append(i)
            continue
        keys = chk.parent.select(F.col(chk.parent_key).alias("_k")) \
                         .filter(F.col("_k").isNotNull()).distinct()
        orphans = df.join(keys, F.col(f"`{chk.column}`") == F.col("_k"), "left_anti")
        parts.append(orphans.agg(F.count("*").alias("violations"))
                            .select(F.lit(i).alias("_i"), "violations"))
    if missing:
        # A check on a column the table lacks cannot pass: one violation.
        parts.append(spark.createDataFrame([(i, 1) for i in missing], "_i int, violations bigint"))
    meta = spark.createDataFrame([(i, c.label, c.severity) for i, c in enumerate(checks)],
                                 "_i int, check string, severity string")
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    res = res.withColumn("_i", F.col("_i").cast("int"))
    out = meta.join(res, "_i", "left").orderBy("_i")
    return out.select(
        "check", "severity", F.col("violations").cast("bigint").alias("violations"),
        F.when(F.col("violations") == 0, "PASS")
         .when(F.col("severity") == WARNING, "WARN").otherwise("FAIL").alias("status"))


def quality_scores(results: DataFrame, keys=("entity", "layer")) -> DataFrame:
    """Per entity and layer: passed / failed / warning counts, score and colour band."""
    g = results.groupBy(*keys).agg(
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
        F.count_if(F.col("status") == "WARN").alias("warnings"),
        F.count("*").alias("_all"))
    score = F.coalesce(F.round((F.col("passed") * 100).cast("decimal(38,6)") / F.col("_all"), 1)
                       .cast("double"), F.lit(0.0))
    return g.select(*keys, "passed", "failed", "warnings", score.alias("score")).withColumn(
        "band", F.when(F.col("score") >= 80, "green").when(F.col("score") >= 60, "yellow")
                 .otherwise("red"))


@dataclass
class Rule:
    """A gate rule: ``critical`` failures abort the write."""
    kind: str
    column: str | None = None
    critical: bool = True
    minimum: int = 1
    pattern: str = EMAIL_PATTERN
    low: float | None = None
    high: float | None = None

    @property
    def label(self) -> str:
        return self.kind if self.kind == "min_count" else f"{self.kind}:{self.column}"


class GateFailed(RuntimeError):
    pass


def evaluate_gate(df: DataFrame, rules: list[Rule]) -> tuple[bool, list[str]]:
    """Run every rule (one aggregate); returns (gate passed, failed rule labels).

    All rules run; a rule of unknown kind or on a missing column fails. The gate
    fails when any critical rule fails.
    """
    known = {"min_count", "not_null", "unique", "regex", "range"}
    checks = [Check(kind="row_count" if r.kind == "min_count" else r.kind, column=r.column,
                    minimum=r.minimum, pattern=r.pattern, low=r.low, high=r.high,
                    severity=ERROR if r.critical else WARNING)
              for r in rules if r.kind in known]
    rows = run_checks(df, checks).collect() if checks else []  # one row per rule
    violations = iter(row.violations for row in rows)
    failed = []
    critical_failed = False
    for r in rules:
        bad = True if r.kind not in known else next(violations) > 0
        if bad:
            failed.append(r.label)
            critical_failed = critical_failed or r.critical
    return (not critical_failed), failed


def enforce_gate(df: DataFrame, rules: list[Rule], entity: str = "table") -> list[str]:
    """Run the gate and raise ``GateFailed`` on a critical failure, before any write.

    Returns the labels of failed non-critical rules. No rules means nothing to check.
    """
    if not rules:
        return []
    ok, failed = evaluate_gate(df, rules)
    if not ok:
        raise GateFailed(f"{entity}: critical rules failed: {', '.join(failed)}")
    return failed
