"""forgepulse: a Spark-native archive and analytics engine for the traffic of hosted code repositories.

Raw API responses land as rows; the engine normalises them into daily views and clones, popular
paths and referrers, counters and fork edges, merges restated data, keeps an editable log of
promotion events and answers the dashboard's questions as DataFrame operators.

Packages:

* ``forgepulse.sources``   - schemas, the archive reader, landed responses, schema conformance, sinks
* ``forgepulse.functions`` - column expressions: JSON payload readers, text cleaning, dates, ranking
* ``forgepulse.operators`` - ``DataFrame -> DataFrame`` operators (normalise, merge, analytics, events)
* ``forgepulse.plans``     - whole jobs over an archive directory (ingest, edits, reports, dashboards)
* ``forgepulse.streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
