"""gemfeed: Spark jobs for an in-game shop feed of purchases and ad impressions.

The library decodes a mixed JSON line feed into typed purchase and ad tables,
computes revenue per gem pack over tumbling windows together with how stale
each result is, joins purchases to the ads the same user saw, and prepares
event datasets from run settings or a card transaction trace.  Every job is a
DataFrame transformation that runs on batch tables and, where it makes sense,
on Structured Streaming sources.
"""

__version__ = "0.1.0"
