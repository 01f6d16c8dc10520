"""Store intermediate tables in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from termstar.sources.files import TemporaryFolder

# Zstandard's fastest level makes much smaller files than Spark's default, Snappy.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termstar-"))
    return sc.getCheckpointDir()


class Scratch(TemporaryFolder):
    """A private scratch folder inside the shared checkpoint directory.

    When used as a context manager, it is deleted on exit. Otherwise it is retained until the
    application ends, because a lazily evaluated DataFrame may still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, get_checkpoint_dir(spark))
        self.spark = spark

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet and read it back to truncate lineage and get size stats."""
        folder = self.path(uuid.uuid4().hex)
        df.write.options(**COMPRESSION).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()
