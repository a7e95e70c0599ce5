"""Population stability (PSI) of features between a reference and a current period.

Edges are the reference deciles (interpolated), rounded to 6 places, with
duplicates removed and then the outer edges opened to -inf and +inf; bins are
``[low, high)``.  Ties therefore shrink the number of bins, and a column with
one distinct value has no bins at all (PSI 0).  A share of exactly 0 becomes
1e-6 without renormalising; an empty side gives a NULL PSI.

The edges are one aggregate over the reference; they are tiny (at most 11
values per feature) and are inlined as literal arrays, so binning every row is
a narrow projection.  Counting unpivots the features and shift scenarios into
``(scenario, feature, bin)`` keys that are partially aggregated before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.exprs import round_half
from tripscope.functions.quantiles import exact_quantiles, quantile

MONITORED_FEATURES = (
    "trip_distance", "duration_minutes", "speed_mph",
    "fare_per_mile", "fare_total_gap", "fare_per_mile_deviation_imputed",
)
FARE_FEATURES = ("fare_per_mile", "fare_total_gap", "fare_per_mile_deviation_imputed")
FARE_SHIFTS = (0.20, 0.35, 0.50)
ZERO_SHARE = 1e-6
REFERENCE, CURRENT = "reference", "current"
STABLE, MODERATE, SIGNIFICANT = "stable", "moderate drift (watch)", "SIGNIFICANT drift (retrain)"


def decile_probs(bins: int = 10) -> list[float]:
    return [round(i / bins, 10) for i in range(bins + 1)]


def open_edges(quantiles: Column) -> Column:
    """Bin edges from ascending quantiles: ties merged, the outermost opened to -inf and +inf; one value gives no bin."""
    distinct = F.array_distinct(F.transform(quantiles, lambda x: round_half(x, 6)))
    n = F.size(distinct)
    inf, ninf = F.lit(float("inf")), F.lit(float("-inf"))
    return F.when(n >= 2, F.concat(F.array(ninf), F.slice(distinct, 2, n - 2), F.array(inf))).otherwise(F.array(inf))


def quantile_edges(ref: DataFrame, cols: Sequence[str] = MONITORED_FEATURES, bins: int = 10,
                   exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """One row per feature: ascending edges (first -inf, last +inf) and the bin count."""
    probs = decile_probs(bins)
    if exact:
        # All features in one refinement, grouped by feature name, over the counts of their distinct values.
        long = ref.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols
        ])).alias("u")).select("u.feature", "u.x")
        counts = long.groupBy("feature", "x").agg(F.count(F.lit(1)).alias("rows"))
        found = exact_quantiles(counts, "x", probs, by=["feature"], times="rows")
        per = ref.sparkSession.createDataFrame(
            [(c, found.get((c,))) for c in cols], "feature string, raw array<double>")
    else:
        agg = ref.agg(*[quantile(F.col(c).cast("double"), probs, exact=False, accuracy=accuracy).alias(f"_q{i}")
                        for i, c in enumerate(cols)])
        per = agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(f"_q{i}").cast("array<double>").alias("raw"))
            for i, c in enumerate(cols)
        ])).alias("e")).select("e.feature", "e.raw")
    edges = F.when(F.col("raw").isNotNull(), open_edges(F.col("raw")))
    return (per.select("feature", edges.alias("edges"))
            .select("feature", "edges", (F.size("edges") - 1).cast("int").alias("bins")))


def collect_edges(edges: DataFrame) -> dict[str, list[float] | None]:
    return {r["feature"]: (list(r["edges"]) if r["edges"] is not None else None) for r in edges.collect()}


def bin_of(x: Column, edges: list[float] | None) -> Column:
    """Index of the ``[low, high)`` bin holding ``x``; -1 when there are no bins."""
    if not edges or len(edges) < 2:
        return F.lit(-1)
    return F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e <= x)) - 1


def _bin_counts(ref: DataFrame, cur: DataFrame, edges: dict, cols: Sequence[str],
                shifts: Sequence[float], scaled: Sequence[str]) -> DataFrame:
    """Counts per (side, shift_pct, feature, bin); shift 0 is the real data."""
    def entries(shift_list):
        out = []
        for c in cols:
            x = F.col(c).cast("double")
            out.append(F.struct(F.lit(0).alias("shift_pct"), F.lit(c).alias("feature"), bin_of(x, edges[c]).alias("bin")))
            for s in shift_list:
                if c in scaled:
                    xs = x * F.lit(1.0 + s)
                    out.append(F.struct(F.lit(int(round(s * 100))).alias("shift_pct"), F.lit(c).alias("feature"),
                                        bin_of(xs, edges[c]).alias("bin")))
        return out

    ref_k = ref.select(F.lit(REFERENCE).alias("side"), F.explode(F.array(*entries(()))).alias("k"))
    cur_k = cur.select(F.lit(CURRENT).alias("side"), F.explode(F.array(*entries(shifts))).alias("k"))
    return (ref_k.unionByName(cur_k)
            .where(F.col("k.bin") >= 0)
            .groupBy("side", "k.shift_pct", "k.feature", "k.bin")
            .agg(F.count(F.lit(1)).alias("rows")))


def _bin_frame(spark, edges: dict, cols: Sequence[str], scenarios: Sequence[int]) -> DataFrame:
    rows = []
    for c in cols:
        e = edges[c]
        if not e:
            continue
        for b in range(len(e) - 1):
            for s in scenarios:
                rows.append((s, c, b, float(e[b]), float(e[b + 1])))
    return spark.createDataFrame(rows, "shift_pct int, feature string, bin int, bin_low double, bin_high double")


def _shares(ref: DataFrame, cur: DataFrame, edges: dict, cols: Sequence[str],
            shifts: Sequence[float], scaled: Sequence[str]) -> DataFrame:
    """Reference and current share per scenario, feature and bin, empty bins included."""
    spark = ref.sparkSession
    sizes = ref.agg(F.count(F.lit(1)).alias("n")).first()["n"], cur.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = _bin_counts(ref, cur, edges, cols, shifts, scaled)
    scenarios = [0] + [int(round(s * 100)) for s in shifts]
    bins = _bin_frame(spark, edges, cols, scenarios)
    ref_counts = counts.where(F.col("side") == REFERENCE).select("feature", "bin", F.col("rows").alias("ref_rows"))
    cur_counts = counts.where(F.col("side") == CURRENT).select(
        F.col("shift_pct").cast("int").alias("shift_pct"), "feature", "bin", F.col("rows").alias("cur_rows"))
    n_ref, n_cur = (F.lit(float(sizes[0])), F.lit(float(sizes[1])))
    # A feature a shift leaves alone keeps its real current counts in that scenario.
    cur_scen = F.when(F.col("feature").isin(*scaled), F.col("shift_pct")).otherwise(F.lit(0))
    out = (bins.withColumn("_cur_scen", cur_scen)
           .join(F.broadcast(ref_counts), ["feature", "bin"], "left")
           .join(F.broadcast(cur_counts.withColumnRenamed("shift_pct", "_cur_scen")), ["_cur_scen", "feature", "bin"], "left")
           .select("shift_pct", "feature", "bin", "bin_low", "bin_high",
                   F.coalesce("ref_rows", F.lit(0)).alias("ref_rows"),
                   F.coalesce("cur_rows", F.lit(0)).alias("cur_rows")))
    return out.select("*",
                      F.try_divide(F.col("ref_rows").cast("double"), n_ref).alias("ref_share"),
                      F.try_divide(F.col("cur_rows").cast("double"), n_cur).alias("cur_share"),
                      F.lit(sizes[0]).alias("_n_ref"), F.lit(sizes[1]).alias("_n_cur"))


def bin_shares(ref: DataFrame, cur: DataFrame, edges: DataFrame | dict,
               cols: Sequence[str] = MONITORED_FEATURES) -> DataFrame:
    """Rows and share per feature, bin and side; empty bins appear with 0 rows."""
    e = edges if isinstance(edges, dict) else collect_edges(edges)
    sh = _shares(ref, cur, e, cols, (), FARE_FEATURES)
    def side(name, rows, share):
        return F.struct(F.lit(name).alias("side"), F.col(rows).alias("rows"),
                        F.when(F.col(rows).isNotNull(), F.col(share)).alias("share"))
    return (sh.select("feature", "bin", "bin_low", "bin_high",
                      F.explode(F.array(side(REFERENCE, "ref_rows", "ref_share"),
                                        side(CURRENT, "cur_rows", "cur_share"))).alias("s"))
            .select("feature", "bin", "s.side", "bin_low", "bin_high", "s.rows", "s.share"))


def _floor_share(c: str) -> Column:
    return F.when(F.col(c) == 0, F.lit(ZERO_SHARE)).otherwise(F.col(c))


def psi_verdict(psi: Column) -> Column:
    return (F.when(psi.isNull(), F.lit(None).cast("string"))
            .when(psi < 0.1, F.lit(STABLE))
            .when(psi < 0.2, F.lit(MODERATE))
            .otherwise(F.lit(SIGNIFICANT)))


def psi_by_scenario(ref: DataFrame, cur: DataFrame, edges: DataFrame | dict,
                    cols: Sequence[str] = MONITORED_FEATURES, shifts: Sequence[float] = (),
                    scaled: Sequence[str] = FARE_FEATURES) -> DataFrame:
    """PSI per (shift_pct, feature); shift 0 compares the real data."""
    e = edges if isinstance(edges, dict) else collect_edges(edges)
    sh = _shares(ref, cur, e, cols, shifts, scaled)
    r, c = _floor_share("ref_share"), _floor_share("cur_share")
    terms = sh.groupBy("shift_pct", "feature").agg(
        F.sum((c - r) * F.log(c / r)).alias("psi"),
        F.max("_n_ref").alias("_n_ref"), F.max("_n_cur").alias("_n_cur"))
    spark = ref.sparkSession
    scenarios = [0] + [int(round(s * 100)) for s in shifts]
    all_keys = spark.createDataFrame([(s, f) for s in scenarios for f in cols], "shift_pct int, feature string")
    sizes_empty = (ref.limit(1).count() == 0) or (cur.limit(1).count() == 0)
    psi = F.coalesce(F.col("psi"), F.lit(0.0))
    if sizes_empty:
        psi = F.lit(None).cast("double")
    return (all_keys.join(F.broadcast(terms), ["shift_pct", "feature"], "left")
            .select("shift_pct", "feature", psi.alias("psi")))


def feature_psi(ref: DataFrame, cur: DataFrame, edges: DataFrame | dict | None = None,
                cols: Sequence[str] = MONITORED_FEATURES, exact: bool = True) -> DataFrame:
    """PSI and verdict per feature, current against reference."""
    if edges is None:
        edges = quantile_edges(ref, cols, exact=exact)
    out = psi_by_scenario(ref, cur, edges, cols)
    return out.select("feature", "psi", psi_verdict(F.col("psi")).alias("verdict"))


def drift_sensitivity(ref: DataFrame, cur: DataFrame, edges: DataFrame | dict | None = None,
                      cols: Sequence[str] = MONITORED_FEATURES, shifts: Sequence[float] = FARE_SHIFTS,
                      scaled: Sequence[str] = FARE_FEATURES) -> DataFrame:
    """PSI after raising current fare features by each shift, reference edges fixed."""
    if edges is None:
        edges = quantile_edges(ref, cols)
    out = psi_by_scenario(ref, cur, edges, cols, shifts, scaled).where(F.col("shift_pct") > 0)
    return out.select("shift_pct", "feature", "psi", psi_verdict(F.col("psi")).alias("verdict"))


def drift_report_wide(long: DataFrame, shifts: Sequence[float] = FARE_SHIFTS) -> DataFrame:
    """Per feature: real PSI and verdict, then PSI and verdict under each shift."""
    pcts = [int(round(s * 100)) for s in shifts]
    cols = [F.max(F.when(F.col("shift_pct") == 0, F.col("psi"))).alias("psi_real")]
    for p in pcts:
        cols.append(F.max(F.when(F.col("shift_pct") == p, F.col("psi"))).alias(f"psi_shift_{p}pct"))
    wide = long.groupBy("feature").agg(*cols)
    ordered = ["feature", "psi_real", psi_verdict(F.col("psi_real")).alias("verdict_real")]
    for p in pcts:
        ordered += [f"psi_shift_{p}pct", psi_verdict(F.col(f"psi_shift_{p}pct")).alias(f"verdict_shift_{p}pct")]
    return wide.select(*ordered)


def drift_report(ref: DataFrame, cur: DataFrame, cols: Sequence[str] = MONITORED_FEATURES,
                 shifts: Sequence[float] = FARE_SHIFTS, scaled: Sequence[str] = FARE_FEATURES,
                 exact: bool = True) -> DataFrame:
    """The wide drift report: every feature under real data and every fare shift."""
    edges = collect_edges(quantile_edges(ref, cols, exact=exact))
    long = psi_by_scenario(ref, cur, edges, cols, shifts, scaled)
    order = {c: i for i, c in enumerate(cols)}
    wide = drift_report_wide(long, shifts)
    return wide.orderBy(F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("feature"))) if order else wide


def drift_report_long(wide: DataFrame) -> DataFrame:
    """The wide report unpivoted: ``shift_pct`` 0 for real data, else the percent in the name."""
    psi_cols = [c for c in wide.columns if c == "psi_real" or c.startswith("psi_shift_")]
    long = wide.unpivot("feature", psi_cols, "scenario", "psi")
    pct_text = F.regexp_extract(F.col("scenario"), r"psi_shift_(\d+)pct", 1)
    shift = F.when(F.col("scenario") == "psi_real", F.lit(0)).otherwise(pct_text.cast("int"))
    return long.select("feature", shift.cast("int").alias("shift_pct"), "psi")


def category_shares(ref: DataFrame, cur: DataFrame, col: str = "day_of_week",
                    values: Sequence[int] = tuple(range(1, 8))) -> DataFrame:
    """Share of each value per period; 0 for a value absent from a side, NULL for an empty side."""
    def side_agg(df, prefix):
        return df.agg(F.count(F.lit(1)).alias(f"{prefix}_n"),
                      *[F.count_if(F.col(col) == v).alias(f"{prefix}_{i}") for i, v in enumerate(values)])
    both = side_agg(ref, "r").crossJoin(side_agg(cur, "c"))
    rows = F.explode(F.array(*[
        F.struct(F.lit(v).cast("long").alias(col),
                 F.try_divide(F.col(f"r_{i}").cast("double"), F.col("r_n").cast("double")).alias("reference_share"),
                 F.try_divide(F.col(f"c_{i}").cast("double"), F.col("c_n").cast("double")).alias("current_share"))
        for i, v in enumerate(values)
    ])).alias("s")
    return both.select(rows).select("s.*").orderBy(col)


def retrain_signal(psi: DataFrame, threshold: float = 0.2) -> DataFrame:
    """One row: whether any feature drifted significantly, the largest PSI, and which drifted."""
    drifted = F.col("psi") >= threshold
    return psi.agg(
        F.coalesce(F.bool_or(drifted), F.lit(False)).alias("retrain"),
        F.max("psi").alias("max_psi"),
        F.array_sort(F.collect_list(F.when(drifted, F.col("feature")))).alias("drifted_features"),
    )


# Reference SQL (DuckDB dialect) over a ``sides`` CTE that tags each feature
# row 'train' or 'validation' (see ``split.CUT_CTE_SQL``).
_UNPIVOT_SQL = ("long AS (SELECT side, feature, x FROM (UNPIVOT (SELECT side, "
                + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MONITORED_FEATURES)
                + " FROM sides) ON " + ", ".join(MONITORED_FEATURES) + " INTO NAME feature VALUE x))")

_EDGES_SQL = """edges AS (
  SELECT feature,
         CASE WHEN len(d) >= 2 THEN list_concat(['-infinity'::DOUBLE], d[2:len(d) - 1], ['infinity'::DOUBLE])
              ELSE ['infinity'::DOUBLE] END AS edges
  FROM (SELECT feature, list_sort(list_distinct(list_transform(
               quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
               lambda v: round(v * 1000000) / 1000000))) AS d
        FROM long WHERE side = 'train' GROUP BY feature)
)"""

QUANTILE_EDGES_BODY_SQL = f""", {_UNPIVOT_SQL}, {_EDGES_SQL}
SELECT feature, edges, CAST(len(edges) - 1 AS INTEGER) AS bins FROM edges"""

FEATURE_PSI_BODY_SQL = f""", {_UNPIVOT_SQL}, {_EDGES_SQL},
binned AS (
  SELECT l.side, l.feature, len(list_filter(e.edges, lambda v: v <= l.x)) - 1 AS bin
  FROM long l JOIN edges e USING (feature)
), bins AS (
  SELECT feature, unnest(range(0, len(edges) - 1)) AS bin FROM edges
), counts AS (
  SELECT feature, bin, count(*) FILTER (WHERE side = 'train') AS r,
         count(*) FILTER (WHERE side = 'validation') AS c
  FROM binned GROUP BY feature, bin
), n AS (
  SELECT count(*) FILTER (WHERE side = 'train') AS nr, count(*) FILTER (WHERE side = 'validation') AS nc
  FROM sides
), shares AS (
  SELECT b.feature, coalesce(k.r, 0) / n.nr AS rs, coalesce(k.c, 0) / n.nc AS cs
  FROM bins b LEFT JOIN counts k USING (feature, bin), n
), terms AS (
  SELECT feature, sum((CASE WHEN cs = 0 THEN 1e-6 ELSE cs END - CASE WHEN rs = 0 THEN 1e-6 ELSE rs END)
                      * ln(CASE WHEN cs = 0 THEN 1e-6 ELSE cs END / CASE WHEN rs = 0 THEN 1e-6 ELSE rs END)) AS psi
  FROM shares GROUP BY feature
), psi AS (
  SELECT e.feature, CASE WHEN n.nr = 0 OR n.nc = 0 THEN NULL ELSE coalesce(t.psi, 0.0) END AS psi
  FROM edges e LEFT JOIN terms t USING (feature), n
)
SELECT feature, psi,
       CASE WHEN psi IS NULL THEN NULL WHEN psi < 0.1 THEN 'stable'
            WHEN psi < 0.2 THEN 'moderate drift (watch)' ELSE 'SIGNIFICANT drift (retrain)' END AS verdict
FROM psi"""

WEEKDAY_SHARES_BODY_SQL = """
SELECT CAST(d.day AS BIGINT) AS day_of_week,
       (SELECT count(*) FILTER (WHERE side = 'train' AND day_of_week = d.day)
               / nullif(count(*) FILTER (WHERE side = 'train'), 0) FROM sides) AS reference_share,
       (SELECT count(*) FILTER (WHERE side = 'validation' AND day_of_week = d.day)
               / nullif(count(*) FILTER (WHERE side = 'validation'), 0) FROM sides) AS current_share
FROM range(1, 8) d(day) ORDER BY day_of_week"""


def _drift_sql(body: str) -> str:
    from tripscope.operators.split import _with_sides
    return _with_sides(body)


QUANTILE_EDGES_SQL = _drift_sql(QUANTILE_EDGES_BODY_SQL)
FEATURE_PSI_SQL = _drift_sql(FEATURE_PSI_BODY_SQL)
WEEKDAY_SHARES_SQL = _drift_sql(WEEKDAY_SHARES_BODY_SQL)
