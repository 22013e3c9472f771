"""Column expressions for splitting text into words and lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java, \s is space, tab, LF, VT, FF and CR. Other Unicode spaces are treated as part of a word.
_WORD = r"\S+"
_LINE = r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"
# Java handles final sigma differently from ICU and lacks the newest Unicode letters.
_JAVA_UNSUPPORTED_CHARS = r"[Σ\p{Cn}]"

# Initializing ICU takes many seconds per executor. With these settings, `lower_case` initializes
# it only when the input requires it. The result is the same either way.
LAZY_ICU = {"spark.sql.icu.caseMappings.enabled": "false"}


def words(text: Column | str) -> Column:
    """Split `text` into words, preserving order, punctuation and case."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def lines(text: Column | str) -> Column:
    """Split `text` into lines, stripping line endings (CRLF, LF or CR). Empty lines are kept."""
    return F.regexp_extract_all(text, F.lit(_LINE), 1)


def lower_case(text: Column) -> Column:
    """Lowercase `text` using the default Unicode case mapping, regardless of executor locale."""
    # Turkish, Azeri and Lithuanian lowercase these letters differently. Appending an empty
    # substring of `text` prevents constant folding, so the locale check runs on the executor.
    has_default_casing = F.lower(F.concat(F.lit("IÌ"), F.left(text, F.lit(0)))) == "iì"
    icu_lowercase = F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast(
        "string"
    )
    return F.when(
        has_default_casing & ~text.rlike(_JAVA_UNSUPPORTED_CHARS), F.lower(text)
    ).otherwise(icu_lowercase)


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(data.cast("string"))


def top_folder(path: Column | str) -> Column:
    """Return the part of a relative path before its first slash, or '' if it has none."""
    return F.regexp_extract(path, r"\A([^/]*)/", 1)
