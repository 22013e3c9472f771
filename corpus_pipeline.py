"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``, where `sf_dir` is the directory containing the
``documents``, ``labels`` and ``benchmark`` datasets. Every stage except the last preserves its
input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import materialize, repartition_small_scan
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.plans import MIN_QUALITY, quality_model, read_corpus, with_tokens
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tasks import temp_column_name
from tallyhouse.storage import ManagedFolders, Storage, make_unique_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below `MIN_QUALITY`. Keep all documents if there are no labels."""
    score_col = temp_column_name()
    scored_df = score_quality(
        repartition_small_scan(docs),
        quality_model(spark, docs, sf_dir),
        score=score_col,
    )
    return scored_df.filter(F.col(score_col) >= MIN_QUALITY).drop(score_col)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified text. Text that was already null or empty is kept as is.
    """
    n_removed_col = temp_column_name()
    deduped_df = remove_repeated_lines(
        repartition_small_scan(docs), n_removed=n_removed_col
    )
    is_changed = F.col(n_removed_col) > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(~is_changed | (F.col("text") != "")).drop(n_removed_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(
        repartition_small_scan(docs), shingle_words=3, max_distance=3
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with any benchmark item."""
    return drop_contaminated(
        repartition_small_scan(docs),
        read_corpus(spark, sf_dir, "benchmark"),
        window_words=10,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, with digests of the ids and the decoded text."""
    return with_tokens(
        spark, repartition_small_scan(docs.select("doc_id", "text"))
    ).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared folder.

    Each output is deleted once the next is complete, so at most two exist at a time.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    storage = ManagedFolders(spark)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = make_unique_path(spark, name)
        storage.claim(stage_dir)
        docs = materialize(stage(spark, docs, sf_dir), f"{stage_dir}/rows")
        if previous_dir:
            storage.remove(previous_dir)
        previous_dir = stage_dir
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's output in `work_dir` on shared storage.

    Output is moved to its final path only when complete, so a rerun resumes from the first
    unfinished stage. `work_dir` is tied to one corpus, which must not change between runs.
    """
    storage = Storage(spark)
    marker_path = f"{work_dir}/_corpus"
    if not storage.exists(marker_path):
        storage.write_text(marker_path, storage.qualified(sf_dir))
    if storage.read_text(marker_path) != storage.qualified(sf_dir):
        raise ValueError(f"{work_dir} holds the stages of another corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{work_dir}/{stage_number}-{name}"
        if not storage.exists(stage_dir):
            with storage.scratch_folder(work_dir) as temp_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{temp_dir}/rows")
                storage.publish(f"{temp_dir}/rows", stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs
