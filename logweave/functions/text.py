"""Text tokenizing with the rules of ``java.lang.String.split("\\W+")``.

Word characters are ASCII letters, digits and underscore; everything else
(accented letters included) separates words.  Java's split keeps a leading
empty token and drops trailing ones, while Spark's ``split`` keeps both, so the
trailing separator run is stripped first.  All of it runs JVM-side inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java regular expressions: a run of non-word characters, and such a run at the very end.
# The second starts only where a run starts and never backtracks, so long runs take linear time.
SEPARATOR_RUN = r"\W+"
TRAILING_SEPARATORS = r"(?<!\W)\W++\z"


def split_words(text: Column) -> Column:
    """Tokens of ``text`` as ``array<string>``.

    null gives null (no tokens); the empty string gives one empty token; text
    made only of separators gives no tokens; a leading separator gives an empty
    first token.
    """
    return _split_stripped(text, _strip_end(text))


def _strip_end(text: Column) -> Column:
    return F.regexp_replace(text, TRAILING_SEPARATORS, "")


def _split_stripped(text: Column, stripped: Column) -> Column:
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR_RUN, -1))
    )


def lower_words(text: Column) -> Column:
    """Full Unicode lower-casing (``İ`` becomes ``i`` plus a combining dot)."""
    return F.lower(text)


def explode_words(df: DataFrame, text: str | Column, keep: list[str], word: str = "word",
                  position: str = "position", lower: bool = False) -> DataFrame:
    """One row per token with its 0-based position; columns in ``keep`` are carried along.

    The lower-cased and the stripped text are columns of their own: the rules of
    splitting use them several times, and each is computed once a row.
    """
    col = F.col(text) if isinstance(text, str) else text
    if lower:
        col = lower_words(col)
    lines = df.select(*keep, col.alias("_text")).withColumn("_stripped", _strip_end(F.col("_text")))
    tokens = _split_stripped(F.col("_text"), F.col("_stripped"))
    return lines.select(*keep, F.posexplode(tokens).alias(position, word)).select(
        *keep, F.col(word), F.col(position).cast("int").alias(position)
    )
