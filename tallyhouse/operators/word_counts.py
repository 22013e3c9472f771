"""Word counts over a text column. See `tallyhouse.functions.text.words` for tokenization rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import words
from tallyhouse.operators.ordering import top_k_per_group


def count_words(df: DataFrame, text_col: Column | str, *group_cols: str) -> DataFrame:
    """Return (group_cols, word, n): each word's count, grouped by `group_cols` if any are given."""
    occurrences = df.select(*group_cols, F.explode(words(text_col)).alias("word"))
    return occurrences.groupBy(*group_cols, "word").agg(F.count("*").alias("n"))


def count_with_document_frequency(
    df: DataFrame, items: Column, item_col: str, doc_freq_col: str
) -> DataFrame:
    """Return (item_col, n, doc_freq_col): occurrence and row counts per element of array `items`.

    Each row emits its distinct elements followed by all its elements. Both counts thus come from
    one partial aggregate by element, and no (row, element) pairs are shuffled.
    """
    in_distinct_prefix = F.col("position") < F.col("n_distinct")
    return (
        df.select(items.alias("every"))
        .select("every", F.array_distinct("every").alias("once"))
        .select(
            F.size("once").alias("n_distinct"), F.concat("once", "every").alias("both")
        )
        .select("n_distinct", F.posexplode_outer("both").alias("position", item_col))
        .filter(F.col("position").isNotNull())
        .groupBy(item_col)
        .agg(
            F.count_if(~in_distinct_prefix).alias("n"),
            F.count_if(in_distinct_prefix).alias(doc_freq_col),
        )
    )


def get_top_words(
    df: DataFrame, text_col: Column | str, group_col: str, k: int = 10
) -> DataFrame:
    """Return each group's `k` most frequent words: (group_col, place, word, n, share).

    share is the word's fraction of all word occurrences in its group. Group keys must not be null.
    """
    counts = count_words(df, text_col, group_col)
    totals = counts.groupBy(group_col).agg(F.sum("n").alias("total"))
    return (
        top_k_per_group(counts, group_col, "word", k)
        .join(totals, group_col)
        .select(
            group_col,
            "place",
            "word",
            "n",
            (F.col("n") / F.col("total")).alias("share"),
        )
    )
