"""Template mining for lines that differ only in variable tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import materialize, scratch_tables
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.line_counts import count_lines

NUMBER = "<num>"
IDENTIFIER = "<id>"
ANY_WORD = "<*>"

_LETTER = r"[\p{L}\p{M}_]"
_WORD = rf"\A{_LETTER}++"
_HEX = "[0-9a-fA-F]"
# A UUID, or at least eight hexadecimal characters that include both digits and letters.
_IDENTIFIER = (
    rf"\b(?:{_HEX}{{8}}(?:-{_HEX}{{4}}){{3}}-{_HEX}{{12}}"
    rf"|(?:0x)?(?=[0-9]*+[a-fA-F])(?=[a-fA-F]*+[0-9]){_HEX}{{8,}}+)\b"
)
_NUMBER = r"[0-9]++(?:\.[0-9]++)*+"
# Every character belongs to exactly one token, so concatenating the tokens restores the line.
_PIECE = rf"{NUMBER}|{IDENTIFIER}|{_LETTER}++|<|[^\p{{L}}\p{{M}}_<]++"
_WILDCARDS_ONLY = r"\A(?:<\*>|\s)*+\z"


def _fold(patterns: DataFrame, key: str) -> DataFrame:
    return patterns.groupBy(key).agg(
        F.sum("n").alias("n"),
        F.sum("n_lines").alias("n_lines"),
        F.min("example").alias("example"),
    )


def _refine_templates(patterns: DataFrame, min_variants: int) -> DataFrame:
    """Replace wildcards with words that are frequent at that position in a template's patterns.

    Uses word counts only, with no pairwise comparison of patterns. Regardless of its size, a group
    of patterns has fewer than `min_variants` frequent words per position.
    """
    keyed = patterns.withColumn("family", F.sha2(F.to_json("template"), 256))
    sizes = keyed.groupBy("family").agg(F.count("*").alias("size"))
    eligible = skew_aware_join(
        keyed, sizes.filter(F.col("size") >= min_variants), ["family"], "inner"
    )
    is_frequent = F.col("count") * min_variants > F.col("size")
    frequent_tokens = (
        eligible.select(
            "family", "size", F.posexplode("pieces").alias("place", "piece")
        )
        .groupBy("family", "size", "place", "piece")
        .count()
        .groupBy("family", "place")
        .agg(F.collect_list(F.when(is_frequent, F.col("piece"))).alias("words"))
        .groupBy("family")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "words")))["words"].alias(
                "common"
            )
        )
    )
    refined_template = F.zip_with(
        "pieces",
        "common",
        lambda token, words: F.when(F.array_contains(words, token), token).otherwise(
            ANY_WORD
        ),
    )
    return (
        skew_aware_join(keyed, frequent_tokens, ["family"])
        .withColumn("template", F.coalesce(refined_template, "pieces"))
        .select(*patterns.columns)
    )


def learn_templates(
    lines: DataFrame, min_variants: int = 10, passes: int = 3
) -> DataFrame:
    """Cluster lines into templates: (template, n, n_lines, example).

    Numbers and ids are masked, and every word starts as a wildcard. Each pass then splits the
    templates: a word becomes a literal if more than ``1 / min_variants`` of a template's distinct
    patterns have it at that position. A template with only wildcards and whitespace falls back to
    the masked line. n counts rows, n_lines counts distinct lines, and example is the
    lexicographically smallest line. Null lines have a null template.
    """
    masked = F.regexp_replace(
        F.regexp_replace("line", _IDENTIFIER, IDENTIFIER), _NUMBER, NUMBER
    )
    line_patterns = count_lines(lines).select(
        masked.alias("pattern"),
        "n",
        F.lit(1).alias("n_lines"),
        F.col("line").alias("example"),
    )
    initial_template = F.transform(
        "pieces", lambda token: F.regexp_replace(token, _WORD, ANY_WORD)
    )
    patterns = (
        _fold(line_patterns, "pattern")
        .withColumn("pieces", F.regexp_extract_all("pattern", F.lit(_PIECE), 0))
        .withColumn("template", initial_template)
    )
    text = F.array_join("template", "")
    template = F.when(text.rlike(_WILDCARDS_ONLY), F.col("pattern")).otherwise(text)
    with scratch_tables(lines.sparkSession) as checkpoint:
        for _ in range(passes):
            patterns = _refine_templates(checkpoint(patterns), min_variants)
        return materialize(_fold(patterns.withColumn("template", template), "template"))
