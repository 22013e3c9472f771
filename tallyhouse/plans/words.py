"""Word count, ranking and topic modeling plans for text files and the documents table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.batch.words import (
    WORD_TOTALS_SCHEMA,
    update_word_totals,
    count_words_in_folder,
    count_words_in_table,
)
from tallyhouse.functions.text import lines, top_folder
from tallyhouse.operators.sketches import frequent_words
from tallyhouse.operators.themes import fit_lda_topics
from tallyhouse.operators.word_counts import (
    count_with_document_frequency,
    get_top_words,
)
from tallyhouse.operators.word_rank import rank_words
from tallyhouse.plans.sql_parts import FILE_WORDS_CTE, WORD_PATTERN
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.datasets import dataset_path
from tallyhouse.sources.deliveries import split_deliveries
from tallyhouse.sources.files import read_files
from tallyhouse.warehouse.tables import create_table, load_table


def _read_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, dataset_path(data_dir, "text_files"), packed=True)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the text files, write the counts to an output folder and return them."""
    output_dir = Workspace(spark, "word-count").output
    return count_words_in_folder(
        spark, dataset_path(data_dir, "text_files"), output_dir, packed=True
    )


WORD_COUNT_SQL = (
    f"WITH {FILE_WORDS_CTE} SELECT word, count(*) AS n FROM file_words GROUP BY word"
)


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build word totals from daily file loads, resubmitting the last to exercise idempotency."""
    table = Workspace(spark, "word-totals").table("word_totals")
    create_table(spark, table, WORD_TOTALS_SCHEMA)
    epoch_day = F.unix_date(F.col("modified_at").cast("date"))
    daily_loads = split_deliveries(
        _read_text_files(spark, data_dir).withColumn("day", epoch_day), "day"
    )
    days = daily_loads.numbers(spark)
    for day in days + days[-1:]:
        update_word_totals(daily_loads.read(spark, day), f"day-{day}", table)
    return load_table(spark, table)


WORD_COUNT_INCREMENTAL_SQL = f"""
WITH {FILE_WORDS_CTE}
SELECT word, count(*) AS n, min(modified_at)::DATE AS first_day, max(modified_at)::DATE AS last_day
FROM file_words GROUP BY word
"""


def table_word_count_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of the documents' lowercased words with counts and document frequencies."""
    run = Workspace(spark, "table-words")
    count_words_in_table(
        spark, run.register(data_dir, "documents"), "text", run.table("words")
    )
    return load_table(spark, run.table("words"))


TABLE_WORD_COUNT_LOWER_SQL = f"""
SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_docs
FROM (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), {WORD_PATTERN})) AS word FROM documents
)
GROUP BY word
"""


def file_line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each line and the text files that contain it."""
    return count_with_document_frequency(
        _read_text_files(spark, data_dir), lines("body"), "line", "n_files"
    )


FILE_LINE_FREQUENCY_SQL = r"""
SELECT line, count(*) AS n, count(DISTINCT file_path) AS n_files
FROM (
    SELECT file_path, unnest(CASE WHEN pieces[-1] = '' THEN pieces[:-2] ELSE pieces END) AS line
    FROM (SELECT file_path, regexp_split_to_array(body, '\r\n|\r|\n') AS pieces FROM text_files)
)
GROUP BY line
"""


def top_words_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each top-level folder."""
    files = _read_text_files(spark, data_dir).withColumn(
        "folder", top_folder("file_path")
    )
    return get_top_words(files, "body", "folder")


TOP_WORDS_PER_FOLDER_SQL = f"""
WITH {FILE_WORDS_CTE}
SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY n DESC, word))::INT AS place,
    word, n, n / sum(n) OVER (PARTITION BY folder) AS share
FROM (
    SELECT if(contains(file_path, '/'), split_part(file_path, '/', 1), '') AS folder, word,
        count(*) AS n
    FROM file_words GROUP BY ALL
)
QUALIFY place <= 10
"""


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.1% of the text, using bounded memory."""
    return frequent_words(_read_text_files(spark, data_dir), "body")


def word_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's centrality in the co-occurrence graph of adjacent words."""
    return rank_words(_read_text_files(spark, data_dir), "body")


def word_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an LDA topic model to the text files and return (kind, theme, item, place, weight).

    Rows of kind theme_word list each topic's top words. Rows of kind file_theme give each file's
    topic distribution, with the file path as the item.
    """
    lda_result = fit_lda_topics(_read_text_files(spark, data_dir))

    def to_output_schema(df: DataFrame, kind: str, item_col: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            "theme",
            F.col(item_col).alias("item"),
            "place",
            "weight",
        )

    return to_output_schema(lda_result.words, "theme_word", "word").union(
        to_output_schema(lda_result.mixes, "file_theme", "file_path")
    )
