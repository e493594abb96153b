"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import atexit
import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.session import CLEAN_CHECKPOINTS, is_local
from tallyhouse.sources.files import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise TallyhouseError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


class ScratchDir:
    """A new, uniquely named subdirectory of the shared checkpoint directory.

    As a context manager, it is deleted on exit. Otherwise it is retained so that DataFrames
    returned to the caller remain readable: until the process exits if Spark's
    ``cleanCheckpoints`` setting is enabled, and indefinitely if not.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._parent = Folder(spark, get_checkpoint_dir(spark))
        self._name = f"tallyhouse-{uuid4().hex}"
        if spark.conf.get(CLEAN_CHECKPOINTS, "false") == "true":
            atexit.register(self._remove)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        atexit.unregister(self._remove)
        self._remove()

    def new_path(self, prefix: str) -> str:
        """Return a unique, unused path inside this directory."""
        return self._parent / f"{self._name}/{prefix}-{uuid4().hex[:12]}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back.

        Like ``checkpoint()``, this truncates the lineage. It also enables column pruning on later
        reads and gives the planner accurate size statistics for choosing broadcast joins.
        """
        path = self.new_path("rows")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_divided(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Materialize like :meth:`keep`, partitioned by the low-cardinality ``partition_col``.

        Later reads that filter on that column benefit from partition pruning.
        """
        path = self.new_path("rows")
        df.write.parquet(path, partitionBy=partition_col)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def _remove(self) -> None:
        self._parent.remove(self._name)
