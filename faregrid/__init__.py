"""faregrid: for-hire trip analytics on Apache Spark.

The package loads monthly trip files and a zone lookup, cleans them into
staged trips, builds a trip fact table and two marts, answers analytical
questions about demand, pricing, tipping and driver pay, and runs declarative
data-quality checks. Every transformation is a ``DataFrame -> DataFrame``
function so Catalyst plans the whole chain; nothing is collected to the
driver except small control values (row counts used to size a broadcast).

Sub-packages:

* ``faregrid.sources``   - file scans, schema conforming, table storage, landing folder
* ``faregrid.functions`` - column helpers: exact decimal sums, rounding, display formats
* ``faregrid.operators`` - staging, zone joins, trip numbering, aggregates, ranks, checks
* ``faregrid.plans``     - marts, analyses, audits, models and the daily refresh
* ``faregrid.streaming`` - incremental versions of ingest, counts, dedup and the monthly mart
* ``faregrid.jobs``      - ready-to-run jobs taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
