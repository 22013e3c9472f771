"""CLI for the corpus operators: ``python -m tallyhouse.llm COMMAND INPUT OUTPUT``.

Inputs are Parquet and must use the operators' default column names. The output must be a new
directory; if it already exists, the command fails before doing any work.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cli.common import add_command, positive, setting
from tallyhouse.frames import repartition_small_scan
from tallyhouse.llm.bpe import Vocabulary, decode_ids, encode_texts
from tallyhouse.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.extraction import extract_main_text, train_extractor
from tallyhouse.llm.language import identify_languages, train_language_profiles
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.neighbours import build_index, nearest_neighbours
from tallyhouse.llm.pii import find_personal_data, redact
from tallyhouse.llm.quality import score_quality, train_quality
from tallyhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tallyhouse.llm.token_files import write_token_files
from tallyhouse.session import build_session
from tallyhouse.storage import Storage


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    if Storage(spark).exists(args.output):
        raise SystemExit(f"tallyhouse.llm: {args.output} exists already")
    return repartition_small_scan(spark.read.parquet(args.input))


def extract_text(spark: SparkSession, args: Namespace) -> None:
    """Replace each web page's HTML with its extracted article text."""
    pages = _read_input(spark, args)
    model = train_extractor(spark.read.parquet(args.input), main_text=args.main_text)
    extract_main_text(pages, model).drop("html").write.parquet(args.output)


def name_languages(spark: SparkSession, args: Namespace) -> None:
    """Identify each document's language, training on documents with a lang label."""
    docs = _read_input(spark, args)
    profiles = train_language_profiles(spark.read.parquet(args.labelled or args.input))
    identify_languages(docs, profiles).write.parquet(args.output)


def rate_quality(spark: SparkSession, args: Namespace) -> None:
    """Score documents with a quality model trained on labels, and filter by minimum score."""
    docs = _read_input(spark, args)
    model = train_quality(
        spark.read.parquet(args.input), spark.read.parquet(args.labels)
    )
    score_quality(docs, model).filter(F.col("score") >= args.min_score).write.parquet(
        args.output
    )


def dedup_lines(spark: SparkSession, args: Namespace) -> None:
    """Remove runs of lines that duplicate earlier ones in the corpus."""
    thresholds = {
        name: getattr(args, name)
        for name in ("min_lines", "min_chars", "min_documents")
    }
    remove_repeated_lines(_read_input(spark, args), **thresholds).write.parquet(
        args.output
    )


def dedup_documents(spark: SparkSession, args: Namespace) -> None:
    """Keep one document per near-duplicate group, or list the groups."""
    operator = near_duplicate_groups if args.list_groups else drop_near_duplicates
    simhash_options = {
        "shingle_words": args.shingle_words,
        "max_distance": args.max_distance,
    }
    operator(_read_input(spark, args), **simhash_options).write.parquet(args.output)


def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain benchmark passages, or remove only those passages."""
    docs = _read_input(spark, args)
    benchmark = spark.read.parquet(args.benchmark)
    if args.cut:
        annotated_df = find_contamination(
            docs, benchmark, window_words=args.window_words
        )
        clean_df = remove_contaminated_spans(annotated_df)
    else:
        clean_df = drop_contaminated(docs, benchmark, window_words=args.window_words)
    clean_df.write.parquet(args.output)


def redact_personal_data(spark: SparkSession, args: Namespace) -> None:
    """Replace PII, such as email and IP addresses or card and phone numbers, with placeholders."""
    known_values = spark.read.parquet(args.known_values) if args.known_values else None
    redact(
        find_personal_data(_read_input(spark, args), known_values=known_values)
    ).write.parquet(args.output)


def find_neighbours(spark: SparkSession, args: Namespace) -> None:
    """Find the nearest embeddings to each query by cosine similarity."""
    index = build_index(_read_input(spark, args))
    queries = spark.read.parquet(args.queries)
    nearest_neighbours(index, queries, args.k).write.parquet(args.output)


def encode(spark: SparkSession, args: Namespace) -> None:
    """Replace each text with its byte-level BPE token ids and their byte offsets."""
    docs = _read_input(spark, args)
    vocabulary = Vocabulary.read(spark, args.ranks)
    encode_texts(docs, vocabulary).drop("text").write.parquet(args.output)


def decode(spark: SparkSession, args: Namespace) -> None:
    """Replace byte-level BPE token ids with their decoded bytes."""
    df = _read_input(spark, args)
    vocabulary = Vocabulary.read(spark, args.ranks)
    decode_ids(df, vocabulary).drop("ids").write.parquet(args.output)


def write_tokens(spark: SparkSession, args: Namespace) -> None:
    """Tokenize documents into flat files that a training job can memory-map."""
    docs = _read_input(spark, args)
    write_token_files(
        docs, args.output, args.tokenizer, args.end_id, n_shards=args.shards
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("tallyhouse.llm", description="Prepare a training corpus.")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def register_command(handler):
        add_arg = add_command(commands, handler).add_argument
        add_arg("input", help="a Parquet file or folder")
        add_arg("output", help="a new folder")
        return add_arg

    add_arg = register_command(extract_text)
    add_arg(
        "--main-text",
        metavar="COLUMN",
        help="holds the right result for some of the pages",
    )

    add_arg = register_command(name_languages)
    add_arg("--labelled", help="Parquet rows of (text, lang); by default the input")

    add_arg = register_command(rate_quality)
    add_arg(
        "--labels",
        required=True,
        help="Parquet rows of (doc_id, quality), 1 for good and 0 bad",
    )
    add_arg("--min-score", type=float, default=0.0)

    add_arg = register_command(dedup_lines)
    add_arg("--min-lines", type=positive, default=1, help="of a run that is deleted")
    add_arg(
        "--min-chars", type=positive, default=20, help="of a rare run that is deleted"
    )
    add_arg(
        "--min-documents",
        type=positive,
        default=10,
        help="that make a short line boilerplate",
    )

    add_arg = register_command(dedup_documents)
    add_arg("--shingle-words", type=positive, default=3)
    add_arg(
        "--max-distance",
        type=int,
        default=3,
        help="bits in which near copies may differ",
    )
    add_arg(
        "--list-groups",
        action="store_true",
        help="write (doc_id, fingerprint, component_id)",
    )

    add_arg = register_command(decontaminate)
    add_arg("--benchmark", required=True, help="Parquet rows of (item_id, text)")
    add_arg("--window-words", type=positive, default=10)
    add_arg(
        "--cut",
        action="store_true",
        help="keep every document, and note what was cut from it",
    )

    add_arg = register_command(redact_personal_data)
    add_arg(
        "--known-values",
        help="Parquet rows of (value): further identifiers to learn from",
    )

    add_arg = register_command(find_neighbours)
    add_arg(
        "--queries",
        required=True,
        help="Parquet rows of (vec_id, embedding), like the input",
    )
    add_arg("--k", type=positive, default=5)

    for handler in (encode, decode):
        register_command(handler)(
            "--ranks", required=True, help="a file of Base64 tokens and their ranks"
        )

    add_arg = register_command(write_tokens)
    add_arg("--tokenizer", required=True, help="a JSON file of the tokenizers library")
    add_arg("--end-id", type=int, required=True, help="follows each document")
    add_arg("--shards", type=positive)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(build_session(args.master, dict(args.conf)), args)
