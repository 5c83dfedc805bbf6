"""logtally: batch and streaming analytics over web logs, text and relational tables on Spark.

Every public function maps DataFrames (or table paths) to DataFrames. The heavy work is
expressed with the DataFrame API so that Catalyst can push filters and projections into the
scans and keep expressions inside whole-stage code generation.
"""

__version__ = "0.1.0"

UNKNOWN_PROVINCE = "未知"  # label given to an address that no range rule holds ("unknown")
