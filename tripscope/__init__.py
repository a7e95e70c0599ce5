"""tripscope: find, explain and monitor unusual taxi trips with Spark DataFrames.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``    read and write trip tables and the trip topic;
* ``functions``  scalar column expressions and distributed quantiles;
* ``operators``  features, quality checks, reports, detection, explanation,
                 bias audits and drift monitoring;
* ``streaming``  the deduplicating, range-gated stream ingest;
* ``plans``      end-to-end jobs that compose the operators over named tables.
"""

__version__ = "0.1.0"
