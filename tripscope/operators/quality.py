"""Data-quality checks: schema, missing values, range expectations and the gate.

Range rules are inclusive ``[min, max]``; a NULL value is neither checked nor
failing, as in common expectation libraries.  All counts for all rules come
from one aggregate, so a check is one pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tripscope.functions.exprs import pct

# Ingest rules: fare within [0, 1000] dollars, passenger count within [0, 10].
INGEST_RULES: dict[str, tuple[float, float]] = {
    "fare_amount": (0.0, 1000.0),
    "passenger_count": (0.0, 10.0),
}

SCHEMA_REPORT_SCHEMA = "position int, column_name string, data_type string, required boolean, present boolean"


def schema_report(df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Names and Spark type names of the columns, plus rows for absent required columns.

    Reads only the schema; no data is scanned.
    """
    req = set(required)
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.name in req, True)
            for i, f in enumerate(df.schema.fields)]
    present = {f.name for f in df.schema.fields}
    rows += [(None, name, None, True, False) for name in required if name not in present]
    return df.sparkSession.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: all rows, NULL-or-NaN rows and their percentage, in one aggregate."""
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]

    def missing(f):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())

    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[missing(f).alias(f"_n{i}") for i, f in enumerate(fields)])
    per_col = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
        for i, f in enumerate(fields)
    ])).alias("c")
    return (agg.select(F.col("_rows").alias("rows"), per_col)
            .select("c.column_name", "rows", "c.nulls", pct("c.nulls", "rows").alias("null_pct")))


def null_features(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Columns of ``cols`` holding any NULL or NaN; fitting a model refuses these."""
    counts = null_counts(df, cols).where(F.col("nulls") > 0).select("column_name").collect()
    return [r[0] for r in counts]


def rule_violation(c: str, lo: float, hi: float) -> F.Column:
    """True when a non-NULL value lies outside ``[lo, hi]``; NULL values never fail."""
    v = F.col(c)
    return v.isNotNull() & ~v.between(lo, hi)


def expect_between(df: DataFrame, rules: Mapping[str, tuple[float, float]] = INGEST_RULES) -> DataFrame:
    """Pass or fail per rule: non-NULL values checked and those outside the range."""
    names = list(rules)
    agg = df.agg(*[
        e for i, n in enumerate(names) for e in (
            F.count(F.col(n)).alias(f"_c{i}"),
            F.count_if(rule_violation(n, *rules[n])).alias(f"_f{i}"),
        )
    ])
    per_rule = F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.lit(float(rules[n][0])).alias("min_value"),
                 F.lit(float(rules[n][1])).alias("max_value"),
                 F.col(f"_c{i}").alias("checked"), F.col(f"_f{i}").alias("failing"))
        for i, n in enumerate(names)
    ])).alias("r")
    return agg.select(per_rule).select("r.*", (F.col("r.failing") == 0).alias("success"))


def failed_rules(rules: Mapping[str, tuple[float, float]] = INGEST_RULES) -> F.Column:
    """Array of the names of the rules a row breaks, in rule order."""
    return F.filter(
        F.array(*[F.when(rule_violation(n, *rules[n]), F.lit(n)) for n in rules]),
        lambda x: x.isNotNull(),
    )


def quality_gate(df: DataFrame, rules: Mapping[str, tuple[float, float]] = INGEST_RULES,
                 nulls: str = "pass") -> tuple[DataFrame, DataFrame]:
    """Split rows into those passing every rule and rejects carrying ``failed_rules``.

    ``nulls="reject"`` makes a NULL in a ruled column a failure of that rule.
    """
    if nulls not in ("pass", "reject"):
        raise ValueError("nulls must be 'pass' or 'reject'")
    if nulls == "pass":
        tagged = df.withColumn("failed_rules", failed_rules(rules))
    else:
        tagged = df.withColumn("failed_rules", F.filter(F.array(*[
            F.when(F.col(n).isNull() | ~F.col(n).between(*rules[n]), F.lit(n)) for n in rules
        ]), lambda x: x.isNotNull()))
    clean = tagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    rejected = tagged.where(F.size("failed_rules") > 0)
    return clean, rejected
