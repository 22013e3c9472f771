from itertools import count

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.cli import build_parser
from tallyhouse.llm.plans import tokenizer_file
from tallyhouse.llm.token_files import read_token_files
from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import create_arrow_table, bag

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 40, "ak ol im en us rat")


@pytest.fixture
def paths(tmp_path):
    return (str(tmp_path / f"table-{index}") for index in count())


@pytest.fixture
def parquet(paths):
    def write_parquet(schema, *rows):
        pq.write_table(create_arrow_table(schema, rows), path := next(paths))
        return path

    return write_parquet


@pytest.fixture
def run(spark, paths):
    """Run a CLI command and return its output directory. Keyword arguments become CLI options."""

    def run_command(command, input_path, *extra_args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        args = build_parser().parse_args(
            [command, input_path, next(paths), *extra_args, *flags]
        )
        args.run(spark, args)
        return args.output

    return run_command


def values(path, column):
    return sorted(pq.read_table(path)[column].to_pylist())


def test_html_to_tokens_pipeline_round_trips(spark, run, parquet):
    # The email address is synthetic test data.
    html = f"<nav>Home</nav><article><p>Ask ann@example.com</p><p>{FIRST}</p></article>"
    texts_path = run("extract-text", parquet("doc_id bigint, html string", (1, html)))
    benchmark_path = parquet("item_id bigint, text string", (7, FIRST))
    assert (
        values(run("decontaminate", texts_path, benchmark=benchmark_path), "text") == []
    )
    cleaned_path = run(
        "redact-personal-data",
        run("decontaminate", texts_path, "--cut", benchmark=benchmark_path),
    )

    ranks_path, tokenizer_path = map(
        tokenizer_file, ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"]
    )
    encoded_path = run("encode", cleaned_path, ranks=ranks_path)
    assert values(run("decode", encoded_path, ranks=ranks_path), "decoded") == [
        b"Ask <email>\n\n\n"
    ]
    tokens_df = read_token_files(
        spark, run("write-tokens", cleaned_path, tokenizer=tokenizer_path, end_id=2)
    )
    assert bag(tokens_df.select("n_tokens")) == bag(
        [len(ids) + 1] for ids in values(encoded_path, "ids")
    )


def test_deduplication(run, parquet):
    docs_path = parquet(DOCS_SCHEMA, (1, FIRST), (2, SECOND), (3, FIRST))
    assert values(run("dedup-lines", docs_path), "text") == sorted([FIRST, SECOND, ""])
    assert values(run("dedup-documents", docs_path), "doc_id") == [1, 2]
    assert values(
        run("dedup-documents", docs_path, "--list-groups"), "component_id"
    ) == [1, 1, 2]


def test_language_identification_and_quality_filtering(run, parquet):
    docs_path = parquet(
        f"{DOCS_SCHEMA}, lang string",
        (1, FIRST, "aa"),
        (2, SECOND, "bb"),
        (3, generate_text(3, 40)),
    )
    labels_path = parquet("doc_id bigint, quality int", (1, 1), (2, 0))
    assert values(run("name-languages", docs_path), "lang_pred") == ["aa", "aa", "bb"]
    assert values(
        run("rate-quality", docs_path, labels=labels_path, min_score=0.5), "doc_id"
    ) == [1, 3]


def test_finds_nearest_neighbours(run, parquet):
    vectors_path = parquet(
        "vec_id bigint, embedding array<float>", *enumerate([[1, 0], [2, 1], [0, 1]])
    )
    assert values(
        run("find-neighbours", vectors_path, queries=vectors_path, k=1), "vec_id"
    ) == [0, 1, 1]


def test_rejects_existing_output_path(spark, parquet, tmp_path):
    args = build_parser().parse_args(
        ["dedup-lines", parquet(DOCS_SCHEMA), str(tmp_path)]
    )
    with pytest.raises(SystemExit, match="exists already"):
        args.run(spark, args)
