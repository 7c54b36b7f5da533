"""vlake: versioned tabular datasets on Spark.

Dataset tables are append-only Parquet with row ids, a tombstone table and a
transaction log; every read goes through a live view built from Spark joins.
The sub-packages hold the building blocks:

- ``sources``   readers for stored tables and landed control files
- ``functions`` column expressions (paths, ids, checksums, masking)
- ``operators`` DataFrame operators (live view, checks, stats, walks, ...)
- ``plans``     complete jobs over a repository folder, one function per job
- ``streaming`` Structured Streaming versions of the ingest and load jobs
"""

from vlake.session import get_session, checkpoint_dir

__all__ = ["get_session", "checkpoint_dir"]
