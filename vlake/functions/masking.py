"""Low-count masking of person counts shown to users."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest non-zero person count ever shown.
MASK_FLOOR = 19


def mask_count(n) -> Column:
    """0 stays 0; any other count is shown as at least ``MASK_FLOOR``."""
    c = F.col(n) if isinstance(n, str) else n
    return F.when(c == 0, F.lit(0).cast("bigint")).otherwise(F.greatest(c, F.lit(MASK_FLOOR)).cast("bigint"))
