"""crease: a Spark-native cricket data warehouse.

Landed web pages, provider API payloads, parsed match documents, provider feed
tables and legacy staging tables go in; validated feed tables, a normalised match
warehouse, data-quality reports, reconciliation candidates and batting, bowling,
team and match analytics come out.  Every job is a DataFrame (or Structured
Streaming) plan, so Catalyst prunes columns and pushes filters down to the scans,
and the work scales with the cluster rather than with one machine.
"""

__version__ = "0.1.0"
