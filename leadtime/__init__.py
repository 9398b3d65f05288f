"""Order-fulfilment analytics and per-product demand forecasting on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators that compose with
``DataFrame.transform``:

* ``leadtime.functions``  column expressions shared by every operator
  (stage durations, Python-compatible rounding, SLA and bottleneck rules).
* ``leadtime.sources``    declared schemas, table readers and sinks
  (versioned Parquet snapshots, CSV exports).
* ``leadtime.operators``  the operators themselves: intake and validation,
  keyed updates, reports and top-k lists, time-series features, forecasting.
* ``leadtime.plans``      named jobs that read a folder of input tables and
  return one result DataFrame each.
* ``leadtime.streaming``  Structured Streaming versions of the intake and
  update jobs.
"""

__version__ = "0.1.0"
