"""Build a tokenised training mix from raw documents: clean, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return the ``documents`` schema. The first stage filters out null and short texts, and every stage accepts
an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.bpe import encode_texts, load_ranks
from leadflow.llm.jaccard import drop_near_duplicates
from leadflow.llm.jobs import (
    BYTE_RANKS_FILE,
    SOURCE_WEIGHTS,
    read_table,
    get_tokenizer_path,
)
from leadflow.llm.line_dedup import dedup_lines
from leadflow.llm.mixing import apply_mix, schedule_mix
from leadflow.llm.quality import assess_quality
from leadflow.llm.words import WORD
from leadflow.sources.scratch import materialize, scratch_space


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest."""
    return _unpack_columns(
        assess_quality(_pack_columns(docs)).filter("kept"), docs, F.col("clean_text")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence. Drop documents this leaves without words."""
    deduped_df = dedup_lines(_pack_columns(docs, "doc_id"))
    return _unpack_columns(
        deduped_df.filter((F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD)),
        docs,
        F.col("text"),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each document appears zero to three times in the output."""
    packed_df = _pack_columns(docs, "doc_id", "source")
    return _unpack_columns(
        apply_mix(packed_df, schedule_mix(packed_df, SOURCE_WEIGHTS)),
        docs,
        F.col("text"),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and flag whether its ids decode back to the original text. Null text yields no tokens."""
    ranks = load_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    return encode_texts(
        docs.select("doc_id", "source", "text"), ranks, round_trip=True
    ).select(
        "doc_id",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_space(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that an operator's output cannot overwrite them."""
    return docs.select(
        *required_cols, "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_columns(
    packed_df: DataFrame, original_df: DataFrame, text: Column
) -> DataFrame:
    """Restore the columns of ``original_df``, replacing ``text`` and recomputing ``n_chars``."""
    overrides = {"text": text, "n_chars": F.length(text).cast("long")}
    return packed_df.select(
        *(
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in original_df.columns
        )
    )
