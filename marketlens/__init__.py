"""marketlens: quality-gated marketplace order analytics on Apache Spark.

The package turns four landed order exports (customers, orders, items,
payments), a landed weather-feed response log, a generated contact list and
landed replies of a scoring model into cleaned tables, quality verdicts and
dashboard reports. Every operator is a plain ``DataFrame -> DataFrame``
function so that Catalyst sees one declarative plan per job; only the
``sources`` writers, the ``plans`` jobs and the ``streaming`` queries run
actions.

Layout:

* ``functions``  - column expressions (null tokens, strict time parsing,
  email validity, money sums, stable hashing, verdict parsing).
* ``sources``    - reading exports and CSV, the table store, the feed fetcher.
* ``operators``  - cleaning, joins, metrics, quality rules, verdicts, feed,
  sampling and data generation.
* ``plans``      - runnable jobs taking ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
