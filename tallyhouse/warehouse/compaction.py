"""Compact the small files produced by frequent appends into fewer, larger files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import estimated_bytes, materialize, quoted
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.files import BINARY_FILES_SCHEMA
from tallyhouse.storage import Storage, get_shared_folder
from tallyhouse.warehouse.partitions import Table
from tallyhouse.warehouse.rewrites import open_table, rewrite_partitions

TARGET_FILE_BYTES = 128 * 2**20


def get_partition_file_stats(
    spark: SparkSession, name: str, where: str = "true"
) -> DataFrame:
    """Return n_files and file_bytes per partition matching `where`, using only the file listing."""
    table = Table(spark, name)
    partition_columns = list(map(quoted, table.partition_columns))
    listing_schema = StructType(
        [
            *StructType.fromDDL(BINARY_FILES_SCHEMA),
            *table.read().select(*partition_columns).schema,
        ]
    )
    files_df = spark.read.load(table.location, "binaryFile", listing_schema)
    # With no files, Spark discovers no partition columns and rejects the schema at read time.
    if estimated_bytes(files_df) <= 1:
        files_df = files_df.limit(0)
    return (
        files_df.groupBy(*partition_columns)
        .agg(F.count("*").alias("n_files"), F.sum("length").alias("file_bytes"))
        .filter(where)
    )


def compact_table(
    spark: SparkSession,
    name: str,
    target_bytes: int = TARGET_FILE_BYTES,
    where: str = "true",
) -> None:
    """Compact partitions matching `where` whose average file size is below half of `target_bytes`.

    Other partitions are skipped, so a rerun is a no-op. Each output file is written by a separate
    task, so large partitions are compacted in parallel. An interrupted run loses no rows.
    """
    table = open_table(spark, name)
    n_files = F.col("n_files")
    file_bytes = F.col("file_bytes")
    fragmented_df = get_partition_file_stats(spark, name, where).filter(
        (n_files > 1) & (file_bytes < n_files * (target_bytes / 2))
    )
    partition_key = F.struct(F.lit(0), *map(quoted, table.partition_columns))
    plan_df = fragmented_df.select(
        table.partition().alias("partition"),
        partition_key.alias("_place"),
        F.ceil(file_bytes / target_bytes).alias("_n_files"),
    ).withColumn("_last_file", F.sum("_n_files").over(Window.orderBy("partition")) - 1)
    with Storage(spark).scratch_folder(get_shared_folder(spark)) as scratch_dir:
        plan_df = materialize(plan_df, f"{scratch_dir}/goals")
        files_per_partition = dict(plan_df.select("partition", "_n_files").collect())

        def repartition_by_output_file(df: DataFrame) -> DataFrame:
            keyed_df = df.withColumns(
                {"_place": partition_key, "_row": F.monotonically_increasing_id()}
            )
            file_index = F.col("_last_file") - F.pmod(
                F.xxhash64("_row"), F.col("_n_files")
            )
            return (
                skew_aware_join(keyed_df, plan_df.drop("partition"), ["_place"])
                .repartitionById(
                    sum(files_per_partition.values()), file_index.cast("int")
                )
                .drop("_place", "_row", "_n_files", "_last_file")
            )

        rewrite_partitions(
            table,
            files_per_partition,
            lambda df: df,
            arrange=repartition_by_output_file,
        )
