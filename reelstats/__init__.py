"""reelstats: rating and tagging analytics over a movie catalog, on Spark.

The library turns raw CSV export lines and stored rating, tag and catalog
tables into reports (the genre ranking, each year's top movies) and into
audits, statistics and models of the same data. Every job is a composition
of DataFrame operations, so Spark's optimizer plans it and the same code runs
on a laptop or a cluster.

Layout:

* ``reelstats.functions``: column expressions (CSV fields, numbers, calendars,
  genres, titles).
* ``reelstats.sources``: reading tables and export lines, writing reports.
* ``reelstats.operators``: DataFrame-to-DataFrame steps.
* ``reelstats.plans``: the jobs, each taking a session and a store folder.
* ``reelstats.streaming``: the incremental versions of ingest and reports.
"""

__version__ = "0.1.0"
