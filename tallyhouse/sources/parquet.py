"""Parquet readers and writers for declared tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.frames import create_small_dataframe
from tallyhouse.sources.tables import Table

COMPRESSION = "zstd"


def read_unpartitioned(
    spark: SparkSession, table: Table, paths: list[str]
) -> DataFrame:
    """Read unpartitioned files with the schema of ``table``, deriving any partition column."""
    if paths:
        df = spark.read.schema(table.schema).parquet(*paths)
    else:
        df = create_small_dataframe(spark, [], table.schema)
    spec = table.partitioning
    return df.withColumn(spec.column, F.expr(spec.expression)) if spec else df


def read_partitioned(
    spark: SparkSession, table: Table, paths: list[str], base_path: str
) -> DataFrame:
    """Read partitions of ``table`` under ``base_path``, including the partition column."""
    spec = table.partitioning
    return (
        spark.read.schema(f"{table.schema}, {spec.column} {spec.data_type}")
        .option("basePath", base_path)
        .parquet(*paths)
        .select(*table.columns, spec.column)
    )


def write_table(df: DataFrame, table: Table, path: str, arranged: bool = False) -> None:
    """Write ``df`` to the new directory ``path``, partitioned and sorted as ``table`` declares.

    Large partitions are written by many tasks and small ones by few. This avoids both stragglers
    from skewed months or tenants and small files from low-volume ones. If ``arranged`` is true,
    the shuffle and sort are skipped, and one file is written per task and partition.
    """
    spec = table.partitioning
    if spec is None:
        df.write.parquet(path, compression=COMPRESSION)
        return
    df = df.withColumn(spec.column, F.expr(spec.expression))
    if spec.order and not arranged:
        sort_key = F.expr(spec.order)
        df = df.repartitionByRange(
            spec.column, sort_key, *table.key
        ).sortWithinPartitions(sort_key)
    elif not arranged:
        df = df.hint("rebalance", spec.column).sortWithinPartitions(spec.column)
    df.write.parquet(path, partitionBy=spec.column, compression=COMPRESSION)
