"""flightdeck: Spark analytics over passenger flight legs.

The library ingests raw leg and passenger exports, validates and types them,
and computes activity counts, frequent-flyer rankings, country runs, co-travel
pairs and groups, data-quality reports, saved reports and streaming updates.
Every analysis is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
