"""How many rows Spark hands to Python at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

TEXT_ROWS = 1_000
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_batches_small(spark: SparkSession) -> None:
    """Lower the session's rows per batch to TEXT_ROWS, as whole texts can be long.

    Every batch is held several times over, in Spark's executor and in its Python workers. A
    session that already asks for fewer rows keeps its setting.
    """
    rows = int(spark.conf.get(SETTING))
    if not 0 < rows <= TEXT_ROWS:
        spark.conf.set(SETTING, str(TEXT_ROWS))
