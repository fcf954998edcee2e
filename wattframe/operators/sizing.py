"""Broadcasting only what is proven small.

Dimension tables grow with the model (units, nodes, series), so a side is broadcast
only when Catalyst's size estimate for its optimized plan stays under a bound. The
estimate costs no Spark job: for file scans it is the size of the files listed,
scaled by the columns kept, and filters, projections and aggregates never make it
smaller than the data they read. It is the same statistic Spark's own automatic
broadcast threshold uses, with an extra allowance for Parquet decompression.

Beyond the bound the join stays a shuffle join, where AQE may still turn it into a
broadcast once the real shuffle sizes are known, and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest in-memory size we broadcast: well inside the driver's and each executor's
# memory even when a few such tables are broadcast in one query.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

# Row bound for sides built from dimension tables (see ``bounded_broadcast``): a few
# million narrow rows fit comfortably in executor memory.
DIMENSION_ROWS = 2_000_000

# Compressed columnar files expand when decoded; the estimate is scaled by this
# factor before it is compared with the bound.
DECODE_EXPANSION = 8


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's estimate of the bytes ``df`` produces (no job is run)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size.toString()) if hasattr(size, "toString") else int(size)


def size_at_most(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when the decoded size estimate of ``df`` is at most ``max_bytes``."""
    return estimated_bytes(df) * DECODE_EXPANSION <= max_bytes


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES,
                      max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its estimated size is within ``max_bytes``, else ``df``.

    Catalyst estimates an inner join's size as the product of its inputs, so a small
    table built by joining dimension tables can look huge. For such sides pass
    ``max_rows``: when the estimate is over the bound, the side is materialised once
    (checkpointed) and a count that reads at most ``max_rows + 1`` of its rows
    decides instead. Use it only for sides computed from dimension tables, never for
    sides derived from the fact table.
    """
    if size_at_most(df, max_bytes):
        return F.broadcast(df)
    if max_rows is not None:
        # Run the side's plan once: checkpoint it (shared checkpoint folder), then count
        # the materialised rows; the join reads the checkpoint instead of re-running it.
        small = df.checkpoint(eager=True)
        if row_count_at_most(small, max_rows):
            return F.broadcast(small)
        return small
    return df
