"""claimscope: claims analytics on Spark.

Validates, repairs and enriches a raw insurance claims extract, publishes it as a
star schema, and answers questions about cost, reserves, service levels, backlog,
year-over-year trends, handler workload, risk-ranked review queues and data
quality. Every operator takes and returns DataFrames and leaves planning to
Catalyst.
"""

from claimscope.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
