"""ledgerloom: Spark DataFrame jobs for a multi-app gaming wallet and a daily price screener.

Operators live in `ledgerloom.operators` (DataFrame in, DataFrame out), scalar
column helpers in `ledgerloom.functions`, readers and writers in
`ledgerloom.sources`, runnable jobs that take a table folder in
`ledgerloom.plans`, and Structured Streaming forms in `ledgerloom.streaming`.
"""

__version__ = "0.1.0"
