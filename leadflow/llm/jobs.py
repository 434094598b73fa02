"""Jobs that run the corpus operators on a directory of ``documents``, ``pages`` and ``embeddings`` tables.

Each job returns one row per input row so that runs can be audited. Jobs that write files take an output
directory, which defaults to a new one under ``spark.checkpoint.dir``. Vocabularies default to files in the
directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.bpe import encode_texts, load_ranks
from leadflow.llm.jaccard import jaccard_join
from leadflow.llm.language import identify_language, sample_references
from leadflow.llm.lattice import link_embeddings
from leadflow.llm.line_dedup import dedup_lines
from leadflow.llm.mixing import round_robin_weights, schedule_mix
from leadflow.llm.quality import assess_quality
from leadflow.llm.token_shards import read_token_shards, write_token_shards
from leadflow.llm.warc import read_archives, write_archives
from leadflow.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = round_robin_weights(1, 2, 3)
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
HELD_OUT_ONE_IN = 5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight sources 1, 2, 3 round-robin at the same corpus size. ``taken`` is the words sampled per document."""
    schedule = schedule_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    doc_cols = ["doc_id", "size", "source_size", "target"]
    return (
        schedule.groupBy("serial", "source", *doc_cols)
        .agg(F.count_if("taken").alias("epochs"))
        .select(
            *doc_cols,
            (F.col("epochs") * F.col("size")).alias("taken"),
            "source",
            "epochs",
        )
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by a Jaccard similarity of at least 0.8 on five-word shingles."""
    components = jaccard_join(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def warc_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read them back and return the record metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    ranks = load_ranks(ranks_path or get_tokenizer_path(BYTE_RANKS_FILE))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # to_json concatenates the ids without allocating a string for each one.
    joined_ids = F.substring_index(F.substring_index(F.to_json("ids"), "[", -1), "]", 1)
    return encode_texts(docs, ranks, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One in five documents is ``held_out`` from training to measure accuracy."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_ONE_IN == 0, F.lit(True)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    references = sample_references(docs.filter(~F.col("held_out")))
    return identify_language(docs.drop("lang"), references).drop("text")


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows seen earlier in the corpus, and return each document with its removed spans."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings transitively by a cosine similarity of at least 0.9.

    ``kept`` flags the smallest id in each cluster. If that id is duplicated, all of its rows are flagged.
    """
    components = link_embeddings(read_table(spark, data_dir, "embeddings"))
    return components.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def build_token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write token ids to compressed shards, then read them back and return each document's offset and checksum."""
    shard_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_path or get_tokenizer_path(WORD_TOKENIZER_FILE)
    write_token_shards(
        read_table(spark, data_dir, "documents"),
        shard_dir,
        tokenizer_file,
        end_id=END_OF_DOCUMENT,
    )
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result, and number of failing lines per rule type."""
    assessed = assess_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    line_cols = [
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "lost_share",
    ]
    return assessed.select("doc_id", *base_cols, "kept", *line_cols)
