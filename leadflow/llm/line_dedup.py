"""Line-level corpus deduplication using only built-in Spark functions.

Every sliding window of three consecutive lines is hashed. The first occurrence of each hash in the corpus
is kept, and later occurrences are marked as duplicates. Overlapping duplicates are merged into spans and
removed. Only hashes are shuffled to find duplicates; the texts are shuffled once, to join with their spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.computed import with_column_no_pushdown
from leadflow.llm.rows import row_key
from leadflow.llm.words import WORD
from leadflow.operators.skew import skew_join
from leadflow.sources.scratch import materialize, scratch_space


def dedup_lines(
    docs: DataFrame, *, window: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every line that is part of a run of ``window`` lines seen earlier in the corpus.

    Lines are split on ``\\n`` and compared exactly. Occurrences are ordered by document id, then by line
    number. Returns every row with its text cleaned, plus ``n_lines`` (before cleaning), ``n_removed_lines``
    and ``removed_spans`` (zero-based ``first`` and ``last`` line), which overwrite existing columns of the
    same name. A fully duplicated text becomes empty.

    A null text stays null and has no lines. Texts shorter than the window are unchanged, and windows with
    no words never count as duplicates. Null ids sort last, and different texts with the same id are ordered
    by hash. Rows with the same id and text are treated as one document and get the same result. Empty input
    produces empty output. Runtime is linear in the text length.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    keyed = docs.select(
        row_key(id_col, text_col).alias("key"), F.struct("*").alias("row")
    )
    text = F.col("row")[text_col]
    lines = F.col("lines")
    spans = F.col("spans")
    with scratch_space(docs.sparkSession) as scratch:
        windows = scratch.keep(
            _hash_windows(keyed.select("key", text.alias("text")), window)
        )
        duplicate_spans = materialize(
            _merge_spans(_find_duplicate_windows(windows), window)
        )

    n_removed = F.aggregate(
        spans, F.lit(0), lambda total, span: total + span["last"] - span["first"] + 1
    )
    metric_cols = {
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "n_removed_lines": F.coalesce(n_removed, F.lit(0)).cast("long"),
        "removed_spans": F.coalesce(spans, F.array()),
    }
    clean_text = F.when(spans.isNull(), text).otherwise(
        F.array_join(_lines_outside_spans(lines, spans), "\n")
    )
    input_cols = {
        name: clean_text if name.lower() == text_col.lower() else F.col("row")[name]
        for name in docs.columns
        if name.lower() not in metric_cols
    }
    # The spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    joined = with_column_no_pushdown(
        keyed.join(duplicate_spans.hint("shuffle_hash"), "key", "left"),
        "lines",
        F.split(text, "\n"),
    )
    return joined.select(
        *(value.alias(name) for name, value in (input_cols | metric_cols).items())
    )


def _hash_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window with the document ``key``, start ``line`` and a 128-bit hash in two columns."""

    def hash_line(line: Column) -> Column:
        hashes = F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias(
            "check"
        )
        return F.struct(*hashes, line.rlike(WORD).alias("has_word"))

    hashed_docs = with_column_no_pushdown(
        docs, "lines", F.transform(F.split("text", "\n"), hash_line)
    ).filter(F.size("lines") >= window)
    window_lines = [F.col("lines")[F.col("line") + offset] for offset in range(window)]
    return (
        hashed_docs.withColumn(
            "line", F.explode(F.sequence(F.lit(0), F.size("lines") - window))
        )
        .filter(
            F.array_contains(
                F.array(*(line["has_word"] for line in window_lines)), True
            )
        )
        .select(
            "key",
            "line",
            *(
                F.xxhash64(*(line[name] for line in window_lines)).alias(name)
                for name in ("hash", "check")
            ),
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return every occurrence of a window except the first.

    Hot keys are partially aggregated before the shuffle and salted for the join back.
    """
    position = F.struct(F.col("key.id").isNull().alias("unnamed"), "key", "line")
    duplicate_hashes = (
        windows.groupBy("hash", "check")
        .agg(F.min(position).alias("earliest"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    joined = skew_join(
        windows.withColumn("place", position),
        duplicate_hashes,
        ["hash", "check"],
        row_id="place",
    )
    return joined.filter(F.col("place") != F.col("earliest")).select("key", "line")


def _merge_spans(duplicates: DataFrame, window: int) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""
    starts = F.col("starts")
    first_windows = F.filter(
        starts,
        lambda line, i: F.coalesce(line - F.get(starts, i - 1) > window, F.lit(True)),
    )
    last_windows = F.filter(
        starts,
        lambda line, i: F.coalesce(F.get(starts, i + 1) - line > window, F.lit(True)),
    )
    spans = F.zip_with(
        first_windows,
        last_windows,
        lambda a, b: F.struct(a.alias("first"), (b + window - 1).alias("last")),
    )
    starts_by_doc = duplicates.groupBy("key").agg(
        F.sort_array(F.collect_set("line")).alias("starts")
    )
    return starts_by_doc.select("key", spans.alias("spans"))


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any span."""

    def get_gap_indices(span_index: Column) -> Column:
        start = F.coalesce(F.get(spans, span_index - 1)["last"] + 1, F.lit(0))
        stop = F.coalesce(F.get(spans, span_index)["first"], F.size(lines))
        return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())

    retained_indices = F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(spans)), get_gap_indices)
    )
    return F.transform(retained_indices, lambda i: lines[i])
