"""tabspark: exploring, testing and modelling large tables on Spark.

The package is organised by kind of work:

* ``sources``   - declared table schemas, Parquet and CSV readers, result writers.
* ``functions`` - column expressions and distribution tails used by the operators.
* ``operators`` - reusable DataFrame-in / DataFrame-out building blocks
  (profiles, cross-tabulations, correlations, tests, sampling, models, metrics).
* ``plans``     - the analysis jobs for the weather, bank campaign and
  passenger tables, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs that keep current weather
  reports and monthly totals up to date from a delivery stream.
"""

__version__ = "0.1.0"
