"""Deduplicate runs of lines across a corpus with a suffix array, keeping the first occurrence.

A unique line cannot be part of a duplicate run, so the suffix array covers only the stretches of
repeated lines between unique ones. Of identical stretches, only the first is indexed. Document
texts are shuffled once, to join them with the runs to remove.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import Transform, materialize, scratch_tables
from tallyhouse.llm.suffix_array import BLOCK_ROWS, longest_earlier_repeats
from tallyhouse.llm.tasks import (
    left_join_results,
    document_key,
    edit_texts,
    temp_column_name,
)
from tallyhouse.operators.joins import skew_aware_join

_TRIM_CHARS = " \t\r"


def _stretches(
    docs: DataFrame, id_column: str, text: str, store: Transform
) -> DataFrame:
    """Return position (``place``) and line ids (``symbols``) per maximal run of repeated lines."""
    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    keyed_df = docs.select(
        document_key(id_column, text).alias("document"), trimmed.alias("lines")
    )
    exploded = F.posexplode(F.array_remove("lines", "")).alias("number", "line")
    # Use 128-bit MD5 because a 64-bit hash would have collisions at a trillion lines.
    lines = store(
        keyed_df.select("document", exploded).withColumn("line", F.unhex(F.md5("line")))
    )
    repeated_lines = lines.groupBy("line").count().filter(F.col("count") > 1)
    line_ids = store(
        repeated_lines.select("line", F.monotonically_increasing_id().alias("symbol"))
    )

    sorted_lines = F.sort_array(F.collect_set(F.struct("number", "symbol")))
    return (
        skew_aware_join(lines, line_ids, ["line"], "inner")
        .groupBy("document")
        .agg(sorted_lines.alias("lines"))
        .select("document", F.posexplode("lines").alias("index", "line"))
        .select("document", "line.*", F.expr("line.number - index AS n_single_before"))
        .groupBy("document", "n_single_before")
        .agg(F.min("number").alias("start"), sorted_lines["symbol"].alias("symbols"))
        .select(F.struct("document", "start").alias("place"), "symbols")
    )


def _find_duplicate_runs(
    stretches: DataFrame, store: Transform, block_rows: int
) -> DataFrame:
    """Return ``(document, start, n_lines)`` for each maximal run with an earlier occurrence."""
    deduped_df = (
        stretches.groupBy("symbols").agg(F.min("place").alias("place")).orderBy("place")
    )
    deduped_df = store(
        deduped_df.withColumn("sequence", F.monotonically_increasing_id())
    )
    full_duplicates = stretches.join(deduped_df, "place", "left_anti").select(
        "place.*", F.size("symbols").alias("n_lines")
    )
    end = F.col("offset") + F.col("repeat")
    prev_end = F.lag(end, default=0).over(
        Window.partitionBy("sequence").orderBy("offset")
    )
    partial_duplicates = (
        longest_earlier_repeats(
            deduped_df.select("sequence", "symbols"), store, block_rows
        )
        .withColumn("is_maximal", end > prev_end)
        .filter("is_maximal")
        .join(deduped_df.select("sequence", "place"), "sequence")
        .selectExpr(
            "place.document", "place.start + offset AS start", "repeat AS n_lines"
        )
    )
    return full_duplicates.unionByName(partial_duplicates)


def _find_frequent_lines(
    stretches: DataFrame, min_documents: int, store: Transform
) -> DataFrame:
    """Return ``(document, start)`` for each line found in at least `min_documents` documents."""
    lines = stretches.select(
        "place.*", F.posexplode("symbols").alias("offset", "symbol")
    )
    doc_counts = lines.groupBy("symbol").agg(
        F.count_distinct("document").alias("n_documents")
    )
    frequent_ids = store(
        doc_counts.filter(F.col("n_documents") >= min_documents).select("symbol")
    )
    frequent_lines = skew_aware_join(lines, frequent_ids, ["symbol"], "left_semi")
    return frequent_lines.selectExpr("document", "start + offset AS start")


def _ranges_to_delete(
    line_lengths: list[int], marks: list[dict], min_lines: int, min_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield line ranges to delete: long runs in full, and the frequent-line parts of short runs.

    Each entry in `marks` is a duplicate run, or a frequent line if its ``n_lines`` is null.
    """
    char_offsets = [0, *accumulate(line_lengths)]
    frequent_lines = {mark["start"] for mark in marks if not mark["n_lines"]}
    for run in (mark for mark in marks if mark["n_lines"]):
        start = run["start"]
        stop = run["start"] + run["n_lines"]
        if char_offsets[stop] - char_offsets[start] >= min_chars:
            yield start, stop
            continue
        for is_frequent, group in groupby(
            range(start, stop), frequent_lines.__contains__
        ):
            line_numbers = list(group)
            if is_frequent and len(line_numbers) >= min_lines:
                yield line_numbers[0], line_numbers[-1] + 1


def _delete_runs(text: str, marks: list[dict], min_lines: int, min_chars: int) -> str:
    lines = text.split("\n")
    line_lengths = [len(line.strip(_TRIM_CHARS)) for line in lines]
    starts = [*(i for i, length in enumerate(line_lengths) if length), len(lines)]
    delete_ranges = _ranges_to_delete(
        [n for n in line_lengths if n], marks, min_lines, min_chars
    )
    output_lines, cursor = [], 0
    for start, stop in sorted(delete_ranges):
        output_lines += lines[cursor : starts[start]]
        cursor = max(cursor, starts[stop])
    deduped_text = "\n".join(output_lines + lines[cursor:])
    return deduped_text if deduped_text.strip(_TRIM_CHARS + "\n") else ""


def remove_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_lines: int = 1,
    min_chars: int = 20,
    n_removed: str = "n_chars_removed",
    block_rows: int = BLOCK_ROWS,
    min_documents: int = 10,
) -> DataFrame:
    """Remove runs of lines with an earlier occurrence and add a count of the characters removed.

    Occurrences are ordered by document id, then by start position. A run must have at least
    `min_lines` lines. If each line appears in at least `min_documents` documents, the run is
    removed as boilerplate regardless of character count. Other runs must also have at least
    `min_chars` characters, which preserves short lines that repeat by chance.

    Lines are compared after trimming spaces, tabs and carriage returns. Blank lines neither count
    towards a run nor end it, and are kept or removed with the preceding line.

    Every row is returned. A text becomes empty if all its lines are removed, and a null text stays
    null. Null ids sort last, and texts that share an id are ordered by hash. Rows with the same id
    and text are treated as one document and get the same result.
    """
    key_col = temp_column_name()
    marks_col = temp_column_name()
    length_col = temp_column_name()
    with scratch_tables(docs.sparkSession) as store:
        stretches = store(_stretches(docs, id_column, text, store))
        marks_df = materialize(
            _find_duplicate_runs(stretches, store, block_rows)
            .filter(F.col("n_lines") >= min_lines)
            .unionByName(
                _find_frequent_lines(stretches, min_documents, store),
                allowMissingColumns=True,
            )
            .groupBy(F.col("document").alias(key_col))
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "n_lines"))).alias(
                    marks_col
                )
            )
        )
    joined_df = left_join_results(
        docs.withColumn(length_col, F.length(text)),
        document_key(id_column, text),
        marks_df,
    )
    delete_runs = partial(_delete_runs, min_lines=min_lines, min_chars=min_chars)
    return (
        edit_texts(joined_df, text, F.col(marks_col), delete_runs)
        .withColumn(n_removed, F.coalesce(F.col(length_col) - F.length(text), F.lit(0)))
        .drop(marks_col, length_col)
    )
