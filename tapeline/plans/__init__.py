"""Predefined jobs and reports over a recorded copy of the feed.

Every plan is a function ``(spark, data_dir) -> DataFrame``. Plans that write output use a new
directory under ``spark.checkpoint.dir`` and return rows read back from it; ``data_dir`` is
read-only. If a plan can be expressed in SQL, a DuckDB reference query named after it is defined
alongside it, and the tests compare their results.
"""

from datetime import datetime

# When the recording's consumers stopped. Plans use this as the default current time.
RECORDING_END = datetime(2025, 3, 29)
