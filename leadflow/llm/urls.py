"""Filter URLs using gradient-boosted trees on lexical features, with explicit allow/block rules as overrides."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.rows import sanitize_text
from leadflow.operators.skew import skew_join
from leadflow.sources.scratch import materialize, scratch_space

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Pseudo-count used to smooth each suffix's block rate toward the overall rate.
_PRIOR_URLS = 20
_TRAINING_PARTITIONS = 8


@dataclass(frozen=True)
class UrlModel:
    """A fitted GBT classifier, its host suffix statistics, and the overall block rate.

    If the training labels had only one class, ``trees`` is None and every URL is scored with the overall rate.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return F.translate(F.regexp_extract(url, _HOST_AND_PATH, 1), _UPPER, _UPPER.lower())


def train_url_model(
    labelled_df: DataFrame,
    *,
    max_rows: int = 200_000,
    trees: int = 20,
    depth: int = 4,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlModel:
    """Train a GBT classifier on URLs with a boolean label, where true means blocked.

    Suffix statistics use all labelled rows. The classifier is fitted on a hash-based sample of at most
    ``max_rows`` distinct rows. Rows with a null label are dropped.
    """
    df = labelled_df.select(
        sanitize_text(url_col).alias("url"),
        F.col(label_col).cast("boolean").cast("int").alias("label"),
    )
    with scratch_space(labelled_df.sparkSession) as scratch:
        df = scratch.keep(df.dropna())
        block_rate = df.agg(F.avg("label")).first()[0] or 0.0
        smoothed_rate = (F.sum("label") + _PRIOR_URLS * block_rate) / (
            F.count("*") + _PRIOR_URLS
        )
        agg_exprs = F.count("*").alias("suffix_urls"), smoothed_rate.alias(
            "suffix_share"
        )
        suffix_stats_df = materialize(
            _with_url_parts(df).groupBy("suffix").agg(*agg_exprs)
        )

        sample_df = scratch.keep(
            df.distinct().orderBy(F.xxhash64("url", "label")).limit(max_rows)
        )
        if sample_df.select("label").distinct().count() < 2:
            return UrlModel(None, suffix_stats_df, block_rate)
        train_df = _with_features(
            sample_df.repartition(_TRAINING_PARTITIONS), suffix_stats_df, block_rate
        )
        classifier = GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=0.3, maxBins=64, seed=0
        )
        return UrlModel(
            classifier.fit(scratch.keep(train_df.select("features", "label"))),
            suffix_stats_df,
            block_rate,
        )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    *,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the model's ``block_score``.

    ``rules`` maps a host and path prefix, such as ``example.org/en/``, to a verdict. A rule matches its host
    and all subdomains. The longest matching rule applies, with block taking precedence on ties. If no rule
    matches, URLs scoring above ``threshold`` are blocked.

    A URL that is null or has no ``://`` gets an empty host and path, matches no rule and falls back to the model.
    URLs are not truncated, and rows are scored independently. Empty input produces empty output. Result
    columns overwrite input columns of the same name.
    """
    rules = rules or {}
    if not all(
        "/" in rule[1:] and verdict in (ALLOW, BLOCK) for rule, verdict in rules.items()
    ):
        raise ValueError(f"each rule must map 'host/path' to {ALLOW!r} or {BLOCK!r}")
    df = pages.select(F.struct("*").alias("row"), sanitize_text(url_col).alias("url"))
    df = _with_features(df, model.suffixes, model.blocked_share)
    if model.trees:
        df = model.trees.transform(df)
        score = vector_to_array(F.col("probability"))[1]
    else:
        score = F.lit(model.blocked_share)

    matched_rule = _match_longest_rule(rules)
    result_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": matched_rule["rule"],
        "verdict": F.coalesce(
            matched_rule["verdict"], F.when(score > threshold, BLOCK).otherwise(ALLOW)
        ),
        "block_score": score,
    }
    passthrough_cols = {
        name: F.col("row")[name]
        for name in pages.columns
        if name.lower() not in result_cols
    }
    return df.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | result_cols).items()
        )
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the lexical feature expressions for a URL, keyed by feature name."""

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))

    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "host_vowel_ratio": match_ratio(host, "[aeiou]"),
        "host_hyphens": count_matches(host, "-"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "parameters_with_value": count_matches(query, "=[^&]+"),
        "suffix_length": F.length(F.substring_index(host, ".", -1)),
        "extension_length": F.length(F.regexp_extract(path, r"\.([^./]*+)\z", 1)),
    }


def _with_url_parts(df: DataFrame) -> DataFrame:
    parts = {
        "host": extract_host(F.col("url")),
        "path": F.regexp_extract("url", _HOST_AND_PATH, 2),
    }
    return df.withColumns(parts).withColumn(
        "suffix", F.substring_index("host", ".", -1)
    )


def _with_features(
    df: DataFrame, suffix_stats_df: DataFrame, block_rate: float
) -> DataFrame:
    feature_cols = [
        *lexical_features(F.col("url"), F.col("host"), F.col("path")).values(),
        F.coalesce("suffix_urls", F.lit(0)),
        F.coalesce("suffix_share", F.lit(block_rate)),
    ]
    joined_df = skew_join(
        _with_url_parts(df), suffix_stats_df, "suffix", "left", row_id="url"
    )
    return joined_df.withColumn(
        "features",
        array_to_vector(F.array(*(column.cast("double") for column in feature_cols))),
    )


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = F.try_divide(
            F.length(text) - F.length(F.replace(text, character)), F.length(text)
        )
        return acc - F.coalesce(probability * F.log2(probability), F.lit(0.0))

    return F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        host, slash, path = rule.partition("/")
        matches = F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
            "path"
        ).startswith(slash + path)
        cases.append(
            F.when(
                matches,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule string, verdict string>"))
