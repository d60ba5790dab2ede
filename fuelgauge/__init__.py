"""fuelgauge: fleet fuel and cost analytics on Spark.

The package turns a fleet's fuel log (one row per refuelling entry) into the
figures a fleet manager reads: KPIs and spending reports, a vehicle efficiency
ranking, a litres-per-trip regression model, isolation-forest fraud alerts and a
trend-times-seasonality monthly cost forecast.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL and MLlib, so the same
code runs on a laptop and on a cluster.

Layout:

* ``fuelgauge.sources``   -- reading tables, parsing uploaded CSV files, reports and models on disk
* ``fuelgauge.functions`` -- column-level helpers (safe division, rounding, calendar, text formats)
* ``fuelgauge.operators`` -- relational and model operators over DataFrames
* ``fuelgauge.plans``     -- end-to-end jobs that read tables from a folder and return a result
* ``fuelgauge.streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
