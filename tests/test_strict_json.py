"""Tests for strict JSON parsing against Python's parser, using synthetic and deliberately malformed documents."""

import json
import random

import pyarrow as pa
from pyspark.sql import functions as F

from leadflow.functions import strict_json as J
from tests.support import optimized_plan


def parse(spark, texts):
    return J.with_json(
        spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())})),
        "fields",
        "text",
    )


def reference_parse_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def test_accepts_only_a_single_valid_json_object(spark):
    rng = random.Random(2)
    valid_json = '{"a": "x\\n\\u00e9", "b": [1, -2.5, null], "A": {"c": true, "c": false}, "a": ""}'
    texts = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{}{}",
        "{},{}",
        "{}]",
        '{},"x"]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    texts += [
        " \t{}\r\n",
        "\ufeff{}",
        "{}\xa0",
        "{}\0",
        "{} // note",
        "```json\n{}\n```",
        '{"a": 01}',
        '{"a": "\t"}',
    ]
    for _ in range(4000):
        index = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:index]
            + rng.choice([*"{}[]\",:\\' \n1x.-", ""])
            + valid_json[index + rng.randint(0, 1) :]
        )

    for text, parsed in (
        parse(spark, texts).select("text", F.to_json("fields")).collect()
    ):
        assert (parsed and json.loads(parsed)) == reference_parse_object(text), text


def test_distinguishes_missing_from_null_and_strings_from_numbers(spark):
    value = F.col("fields")["k"]
    parsed_df = parse(
        spark,
        ["{}", '{"k": null}', '{"k": "7"}', '{"k": 7}', '{"k": true}', '{"K": 7}'],
    )
    actual_df = parsed_df.select(
        value.isNull(), J.is_null(value), J.as_string(value), J.as_rounded_int(value)
    )
    assert list(map(tuple, actual_df.collect())) == [
        (True, False, None, None),
        (False, True, None, None),
        (False, False, "7", None),
        (False, False, None, 7),
        (False, False, None, None),
        (True, False, None, None),
    ]


def test_extracts_integer_literals_verbatim(spark):
    integers = ["7", "-7", "0", "-0", "9" * 25, "9" * 60]
    non_integers = ["1.0", "0.0", "1e2", "9" * 25 + ".0", '"7"', "[7]", "true", "null"]
    parsed_df = parse(
        spark,
        [
            f'{{"note": "say \\"k\\": 1", "k": {value}}}'
            for value in integers + non_integers
        ],
    )
    literals_df = parsed_df.select(
        J.extract_integer_literal(F.col("fields")["k"], "text", F.lit("k"))
    )
    assert [row[0] for row in literals_df.collect()] == integers + [None] * len(
        non_integers
    )


def test_replaces_lone_surrogates_and_preserves_surrogate_pairs(spark):
    escapes = {
        "\\ud83d\\uDE00": "😀",
        "\\ud83d": "?",
        "\\uDE00\\ud83d\\ud83d\\ude00": "??😀",
        "\\\\ud83d": "\\ud83d",
    }
    strings_df = parse(spark, [f'{{"k": "{escape}"}}' for escape in escapes]).select(
        J.as_string(F.col("fields")["k"])
    )
    expected = [
        text.replace("?", "\N{REPLACEMENT CHARACTER}") for text in escapes.values()
    ]
    assert [row[0] for row in strings_df.collect()] == expected


def test_deep_nesting_and_long_strings_do_not_fail_the_job(spark):
    texts = ['{"k":' + "[" * depth + "]" * depth + "}" for depth in (900, 100_000)]
    texts.append('{"k":"' + "\\n" * 500_000 + "\\ud800" + '"}')
    actual_df = parse(spark, texts).select(J.is_string(F.col("fields")["k"]))
    assert [row[0] for row in actual_df.collect()] == [False, None, True]


def test_filters_do_not_reparse_json(spark, small_dir):
    parsed_df = J.with_json(
        spark.read.parquet(f"{small_dir}/submissions.parquet"), "fields", "payload"
    )
    filtered_df = parsed_df.filter(
        J.is_string(F.col("fields")["email"]) & J.is_string(F.col("fields")["role"])
    )
    assert optimized_plan(filtered_df).count("parseJson") == 1
