"""Order analytics and script-dependency analytics as Spark DataFrame jobs.

Subpackages:

- ``sources``: table, CSV and folder readers, and the table writers.
- ``functions``: column expressions (list parsing, run-payload decoding).
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: complete jobs that read named tables from a folder and return a result.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
