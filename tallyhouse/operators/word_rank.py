"""TextRank: ranking words by centrality in their adjacency graph (Mihalcea and Tarau, 2004)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import Transform, cached, materialize, scratch_tables
from tallyhouse.functions.text import words
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.session import session_settings

# All iterations have the same, evenly partitioned plan, so they can reuse generated code
# and gain nothing from adaptive replanning.
_ITERATION_SETTINGS = {
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.adaptive.enabled": "false",
}


def _build_edges(
    df: DataFrame, text_col: Column | str, checkpoint: Transform
) -> DataFrame:
    """Return each pair of different adjacent words once per direction, as (word, neighbour)."""
    tokens = F.col("sequence")
    n_pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.arrays_zip(F.slice(tokens, 1, n_pairs), F.slice(tokens, 2, n_pairs))
    edges = checkpoint(
        df.select(words(text_col).alias("sequence"))
        .select(F.inline(bigrams).alias("left", "right"))
        .filter(F.col("left") != F.col("right"))
        .selectExpr("least(left, right) AS word", "greatest(left, right) AS neighbour")
        .distinct()
    )
    return edges.union(edges.select("neighbour", "word"))


def _build_adjacency_chunks(
    edges: DataFrame, vocabulary: DataFrame, n_chunks: Column
) -> DataFrame:
    """Return adjacency lists as (id, chunk, targets), partitioned and sorted for a merge join."""
    targets = vocabulary.selectExpr("word AS neighbour", "id AS target")
    return (
        skew_aware_join(
            skew_aware_join(edges, vocabulary, ["word"], "inner"),
            targets,
            ["neighbour"],
            "inner",
        )
        .withColumn("chunk", F.pmod(F.xxhash64("target"), n_chunks))
        .repartition("id", "chunk")
        .groupBy("id", "chunk")
        .agg(F.collect_list("target").alias("targets"))
        .sortWithinPartitions("id", "chunk")
    )


def rank_words(
    df: DataFrame,
    text_col: Column | str,
    iterations: int = 10,
    damping: float = 0.85,
    chunk_size: int = 4096,
) -> DataFrame:
    """Return (word, degree, score) for every word that has a neighbour.

    Scores start at 1. In each iteration a word splits its score equally among its distinct
    neighbours, and gets ``1 - damping`` plus `damping` times the sum of its incoming contributions.

    A common word is adjacent to much of the vocabulary, so adjacency lists are split into chunks
    of about `chunk_size`. Chunks stay in their cached partitions; only ids and scores are shuffled.
    """
    with scratch_tables(df.sparkSession) as checkpoint:
        edges = _build_edges(df, text_col, checkpoint)
        degrees = edges.groupBy("word").agg(F.count("*").alias("degree"))
        vocabulary = checkpoint(
            degrees.withColumn("id", F.monotonically_increasing_id())
        )
        return _run_pagerank(edges, vocabulary, iterations, damping, chunk_size)


def _run_pagerank(
    edges: DataFrame,
    vocabulary: DataFrame,
    iterations: int,
    damping: float,
    chunk_size: int,
) -> DataFrame:
    n_chunks = F.ceil(F.col("degree") / chunk_size)
    chunk_id = F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk")
    contribution = (F.col("score") / F.col("degree")).alias("share")
    new_score = (1 - damping + damping * F.sum("share")).alias("score")
    scores = vocabulary.select("id", "degree", F.lit(1.0).alias("score"))
    with (
        session_settings(edges.sparkSession, _ITERATION_SETTINGS),
        cached(_build_adjacency_chunks(edges, vocabulary, n_chunks)) as chunks,
    ):
        for _ in range(iterations):
            # Edges are bidirectional, so a word's contribution count equals its degree.
            scores = (
                chunks.join(
                    scores.select("id", chunk_id, contribution).hint("merge"),
                    ["id", "chunk"],
                )
                .select(F.explode("targets").alias("id"), "share")
                .groupBy("id")
                .agg(F.count("*").alias("degree"), new_score)
            )
        return materialize(
            vocabulary.join(scores.drop("degree").hint("merge"), "id").drop("id")
        )
