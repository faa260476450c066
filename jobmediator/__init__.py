"""Job-market data integration on Spark.

The package reads job offers, professional events and station traffic from
differently shaped sources, normalises them into four integrated tables
(``offres``, ``entreprise``, ``networking``, ``transports``), keeps the company
table consistent as offers change, and exposes the mediated views that cross
those tables.  Everything is expressed with Spark DataFrames so that Catalyst
plans it and the work spreads over the cluster.

Layout:

* ``functions``  -- column expressions (case folding, LIKE patterns, parsers)
* ``sources``    -- raw readers (Parquet, JSON, CSV) and table writers
* ``operators``  -- relational building blocks (substring join, quarantine,
  change application, connected components)
* ``plans``      -- the queries: ingestion, company table, views, analytics
* ``streaming``  -- Structured Streaming jobs that keep the tables current
* ``jobs``       -- one entry point per query, taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
