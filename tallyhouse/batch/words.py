"""Word count jobs for folders, tables and incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import repartition_small_scan
from tallyhouse.functions.text import LAZY_ICU, lower_case, words
from tallyhouse.operators.word_counts import count_with_document_frequency, count_words
from tallyhouse.session import session_settings
from tallyhouse.sources.files import read_text
from tallyhouse.warehouse.partitions import WHOLE_TABLE_PARTITION
from tallyhouse.warehouse.rewrites import open_table, rewrite_partitions_once
from tallyhouse.warehouse.tables import create_table, load_table, save_table

WORD_TOTALS_SCHEMA = "word string, n bigint, first_day date, last_day date"


def count_words_in_folder(
    spark: SparkSession, input_dir: str, output_dir: str, packed: bool = False
) -> DataFrame:
    """Write (word, n) for all text files under `input_dir`, overwriting any existing output."""
    counts_df = count_words(read_text(spark, input_dir, packed), "text")
    counts_df.write.parquet(output_dir, "overwrite")
    return spark.read.schema(counts_df.schema).parquet(output_dir)


def count_words_in_table(
    spark: SparkSession, source_table: str, text_col: str, target_table: str
) -> None:
    """Overwrite `target_table` with case-insensitive (word, n, n_docs) counts for `text_col`."""
    text_df = repartition_small_scan(load_table(spark, source_table, [text_col]))
    counts_df = count_with_document_frequency(
        text_df, words(lower_case(F.col(text_col))), "word", "n_docs"
    )
    with session_settings(spark, LAZY_ICU):
        save_table(counts_df, target_table, "overwrite")


def update_word_totals(files_df: DataFrame, load_id: str, table: str) -> bool:
    """Merge word counts from new (modified_at, body) rows into `table`, once per `load_id`.

    The table is created with `WORD_TOTALS_SCHEMA` if missing. Only the new text is read, but the
    totals are fully rewritten because any sizeable load touches words across the vocabulary. The
    load id is committed together with its counts, so retrying an interrupted job does not double
    count. Returns whether this call applied the load.
    """
    spark = files_df.sparkSession
    create_table(spark, table, WORD_TOTALS_SCHEMA)
    day = F.col("modified_at").cast("date")
    occurrences_df = files_df.select(F.explode(words("body")), F.lit(1), day, day)

    def merge_counts(existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.union(occurrences_df)
            .groupBy("word")
            .agg(
                F.sum("n").alias("n"),
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
            )
        )

    return rewrite_partitions_once(
        open_table(spark, table), load_id, [WHOLE_TABLE_PARTITION], merge_counts
    )
