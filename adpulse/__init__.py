"""adpulse: Spark DataFrame jobs for advertising spend, click funnels, keyword
weight sets and a call-home device fleet.

Operators take and return DataFrames and never collect rows to the driver.
Jobs in :mod:`adpulse.plans` read whole tables from a folder of Parquet files
and chain the operators; :mod:`adpulse.streaming` keeps the same results
current with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
