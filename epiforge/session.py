"""Session-level helpers: shared folders, size-checked broadcasts, lineage cuts."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension-like side may have before we stop
# broadcasting it and fall back to a shuffled join.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names it; nothing here invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; epiforge needs a shared folder "
            "for checkpoints and written tables"
        )
    # Make RDD/DataFrame checkpoint() use the same folder.
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder holding the warehouse tables.

    ``epiforge.warehouse.dir`` wins; otherwise a ``warehouse`` folder under
    the shared checkpoint folder.
    """
    root = spark.conf.get("epiforge.warehouse.dir", None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/epiforge-warehouse"


def new_run_id() -> str:
    """Sortable, unique name for the outputs of one run."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def bounded_broadcast(df: DataFrame, bound: int | None = None,
                      max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only if it is proven small.

    ``bound`` is a known upper bound on its rows (for example the row count
    of the seed input it is derived from); without one the rows are counted.
    Above ``max_rows`` the plain DataFrame is returned and Spark plans a
    shuffled join instead.
    """
    n = df.count() if bound is None else bound
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` once to the shared folder and reading it back.

    One job (a reliable ``checkpoint()`` computes its plan twice), the files
    survive executor loss (unlike a local checkpoint), and later plans start
    from a plain Parquet scan - with statistics, pruning and pushdown -
    instead of re-deriving and re-optimising the whole lineage. Each call
    writes a new folder named for this run; nothing is overwritten.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/epiforge-stage/{new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
