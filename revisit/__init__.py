"""revisit: Spark analytics for repeatedly inspected establishments.

The package turns raw inspection exports into cleaned violation rows, a visit
history per establishment, a weighted hygiene index, summaries by area and
period, an entity fixed-effects regression and the tables behind maps and trend
charts.  Every step is a lazy ``DataFrame -> DataFrame`` transformation, so the
pieces chain with ``df.transform`` and run distributed on any Spark cluster.

Sub-packages:

* ``revisit.functions``  column expressions: parsers and normalisers
* ``revisit.sources``    readers and writers: tables, CSV, export pages, boundaries
* ``revisit.operators``  cleaning, spatial join, history, scoring, summaries,
                         panel regression, map layers, data quality, upserts
* ``revisit.plans``      ready-made queries and jobs over a folder of tables
* ``revisit.streaming``  Structured Streaming versions of the landing jobs
"""

__version__ = "0.1.0"
