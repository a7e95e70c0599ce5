"""Reports that can be asked for by name.

The catalogue is a table from names to jobs, so a report that is asked for
reads exactly what its job reads and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.plans import jobs

#: Name: what it is about, the question it answers, and its job.
REPORTS = {
    "avg_speed_by_hour": ("traffic", "How fast do trips go in each hour?", jobs.avg_speed_by_hour),
    "avg_tip_by_hour": ("money", "In which hours do passengers tip best?", jobs.avg_tip_by_hour),
    "busiest_hours": ("traffic", "How many trips start in each hour?", jobs.busiest_hours),
    "excluded_by_hour": ("data quality", "When do trips occur that the analysis sets aside?", jobs.excluded_by_hour),
    "executive_summary": ("money", "How many trips were there, and what did they bring in?", jobs.executive_summary),
    "expensive_routes": ("routes", "Which well-travelled routes cost most per mile?", jobs.expensive_routes),
    "longest_trips": ("routes", "Which trips went furthest?", jobs.longest_trips),
    "pickup_hotspots": ("routes", "In which zones do most trips start?", jobs.pickup_hotspots),
    "popular_routes": ("routes", "Between which zones do most trips go?", jobs.popular_routes),
    "revenue_by_hour": ("money", "Which hours bring in most?", jobs.revenue_by_hour),
    "route_deviation_extremes": ("unusual trips", "Which fares stray furthest from their route's usual price?", jobs.route_deviation_extremes),
    "top_anomalies": ("unusual trips", "Which flagged trips does the forest find most unusual?", jobs.top_anomalies),
    "top_fares": ("money", "Which trips cost most?", jobs.top_fares),
    "vendor_comparison": ("money", "How do the meter vendors compare?", jobs.vendor_comparison),
}


def available_reports(spark: SparkSession) -> DataFrame:
    """``name, topic, question`` of every report, to choose from."""
    return spark.createDataFrame([(name, *about[:2]) for name, about in REPORTS.items()], "name string, topic string, question string")


def run_named_query(spark: SparkSession, root: str, name: str = "top_anomalies") -> DataFrame:
    """The report of that name over the tables in ``root``."""
    if name not in REPORTS:
        raise KeyError(f"no report is called {name}; there are {', '.join(REPORTS)}")
    return REPORTS[name][2](spark, root)
