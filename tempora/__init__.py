"""tempora: date-aligned indicator tables from raw external feeds, on Spark.

The package turns raw feed tables (pandemic reports, economic series,
industry sheets, weather readings, market quotes, forecasts, web analytics
and search interest) into cleaned and transformed layers keyed by date.

Layout:

* ``functions``  column-level helpers (date parsing, number parsing, means).
* ``operators``  DataFrame -> DataFrame building blocks (windows, reshaping,
  joins, aggregates, scoring).
* ``sources``    table access, layered storage and the incremental manifest.
* ``plans``      one module per feed, composing operators into the jobs.
* ``streaming``  Structured Streaming jobs that keep current tables up to date.
"""

__version__ = "0.1.0"
