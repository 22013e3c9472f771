"""Topic modelling on the word counts of text files, using latent Dirichlet allocation (LDA)."""

from typing import NamedTuple

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import empty_frame, materialize, scratch_tables
from tallyhouse.functions.text import LAZY_ICU, lower_case
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.theme_model import (
    LdaModel,
    fit_lda_model,
    get_top_features,
    infer_topic_distributions,
)
from tallyhouse.session import session_settings

TOPIC_WORDS_SCHEMA = "theme int, place int, word string, weight double"
FILE_TOPICS_SCHEMA = "file_path string, place int, theme int, weight double"

_TERM_PATTERN = r"[\p{L}\p{M}]{2,}+"
# Just above the optimizer's lower bound of 1, to favour few topics per file and few words per topic.
_CONCENTRATION = 1.1


class LdaResult(NamedTuple):
    """Topic words (`TOPIC_WORDS_SCHEMA`) and file topics (`FILE_TOPICS_SCHEMA`), highest weight ranked first."""

    words: DataFrame
    mixes: DataFrame


def _describe_topics(
    model: LdaModel, vocabulary: DataFrame, words_per_theme: int
) -> DataFrame:
    """Map each topic's top features to terms. On a hash collision, split the weight by term count."""
    top_features = vocabulary.sparkSession.createDataFrame(
        get_top_features(model, 2 * words_per_theme),
        "theme int, slot int, weight double",
    )
    term_fraction = F.col("total") / F.sum("total").over(
        Window.partitionBy("theme", "slot")
    )
    rank = F.row_number().over(
        Window.partitionBy("theme").orderBy(F.desc("weight"), "term")
    )
    return (
        vocabulary.join(F.broadcast(top_features), "slot")
        .withColumn("weight", F.col("weight") * term_fraction)
        .select("theme", rank.alias("place"), F.col("term").alias("word"), "weight")
        .filter(F.col("place") <= words_per_theme)
    )


def _rank_file_topics(distributions: DataFrame) -> DataFrame:
    ranked = F.expr(
        "array_sort(transform(mix, (weight, at) -> struct(-weight, at AS theme)))"
    )
    weight = F.col("mix")[F.col("col.theme")]
    return distributions.select("file_path", "mix", F.posexplode(ranked)).select(
        "file_path",
        (F.col("pos") + 1).alias("place"),
        "col.theme",
        weight.alias("weight"),
    )


def fit_lda_topics(
    files: DataFrame,
    n_themes: int = 7,
    words_per_theme: int = 10,
    n_features: int = 2**18,
    max_doc_fraction: float = 0.3,
    iterations: int = 40,
    seed: int = 1,
) -> LdaResult:
    """Fit LDA to (file_path, body) rows and return each topic's words and each file's topics.

    Terms are lowercased runs of letters. Terms in more than `max_doc_fraction` of the files are
    dropped as language-independent stop words, and terms in a single file as uninformative. The
    rest are hashed into `n_features` buckets and joined back to their text afterwards. Each
    iteration of expectation maximisation scans every file. A file with no remaining terms keeps
    the uniform prior distribution.
    """
    spark = files.sparkSession
    term = F.explode(
        F.regexp_extract_all(lower_case(F.col("body")), F.lit(_TERM_PATTERN), 0)
    )
    term_id = F.xxhash64("term")
    with scratch_tables(spark) as checkpoint:
        with session_settings(spark, LAZY_ICU):
            occurrences = files.select("file_path", term.alias("term"))
            counts = checkpoint(
                occurrences.groupBy("file_path", "term").agg(F.count("*").alias("n"))
            )
        vocabulary = checkpoint(
            counts.groupBy("term")
            .agg(F.sum("n").alias("total"), F.count("*").alias("n_files"))
            .filter(
                F.col("n_files").between(2, max(2, max_doc_fraction * files.count()))
            )
            # F.hash matches HashingTF's hash for numbers, but not for strings.
            .withColumn("slot", F.pmod(F.hash(term_id), F.lit(n_features)))
        )
        if vocabulary.isEmpty():
            return LdaResult(
                empty_frame(spark, TOPIC_WORDS_SCHEMA),
                empty_frame(spark, FILE_TOPICS_SCHEMA),
            )
        bags_of_words = (
            skew_aware_join(counts, vocabulary.select("term"), ["term"], "left_semi")
            .select(
                "file_path",
                F.array_repeat(term_id, F.col("n").cast("int")).alias("terms"),
            )
            .unionByName(files.select("file_path"), allowMissingColumns=True)
            .groupBy("file_path")
            .agg(F.flatten(F.collect_list("terms")).alias("terms"))
        )
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=n_features
        )
        vectors = checkpoint(
            hashing_tf.transform(bags_of_words)
            .drop("terms")
            .sortWithinPartitions("file_path")
        )
        model = fit_lda_model(
            vectors,
            n_themes,
            n_features,
            file_concentration=_CONCENTRATION,
            theme_concentration=1
            + (_CONCENTRATION - 1) * min(vocabulary.count() / n_features, 1),
            iterations=iterations,
            seed=seed,
        )
        topic_words = _describe_topics(model, vocabulary, words_per_theme)
        file_topics = _rank_file_topics(
            infer_topic_distributions(vectors, model, _CONCENTRATION)
        )
        return LdaResult(materialize(topic_words), materialize(file_topics))
