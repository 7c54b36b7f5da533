"""Complete jobs over a repository folder.

Every public job takes ``(spark, root)``, where ``root`` is the folder holding
the repository's Parquet tables, and returns a lazy DataFrame. Where a job's
result can be stated in plain SQL, a ``.sql`` file of the same name sits next
to the module and states it independently (used by the tests).
"""

import os

SQL_DIR = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """Text of the SQL statement of the same name beside the job modules."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
