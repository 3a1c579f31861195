"""marketlens: marketplace analytics on Spark.

The package turns the raw extracts of an online marketplace (orders, items,
buyers, sellers, products, payments, reviews, locations) into report tables,
statistical tests, customer segments and per-series revenue forecasts.  Every
operator takes and returns Spark DataFrames, so the work runs where the data
lives: Spark SQL for joins and aggregates, MLlib for iterative fits, and
grouped Arrow jobs only where a per-group numerical routine is needed.

Sub-packages:

* ``sources``   -- declared schemas, raw readers, cleaning and typed loads.
* ``functions`` -- column expressions: timestamp parsing, tokenising, p-values.
* ``operators`` -- reusable table operators (ranking, sampling, profiling,
  statistics, time series, approximate aggregates).
* ``plans``     -- the end-to-end analyses, each a function of a data folder.
* ``streaming`` -- incremental ingestion and running aggregates.
"""

__version__ = "0.1.0"
