"""Fuzz every JSON input of the jobs with synthetic values and compare against exact arithmetic in Python."""

import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from leadflow.plans import intake, maintenance, providers
from tests.support import (
    START,
    payload,
    make_reply,
    make_score_body,
    collect_sorted_tuples,
    write,
)

STRINGS = [
    '""',
    '"A"',
    '"a"',
    '"85"',
    '"-07"',
    '" 1"',
    '"1.0"',
    '"true"',
    '"{}"',
    '"`.\\u0000"',
    '"😀"',
    '"\\uffff"',
]
LONE_SURROGATES = ['"\\ud800"', '"\\udc00"']


def random_number(rng):
    integer_part = rng.choice(
        [
            "0",
            "1",
            "69",
            "70",
            "99",
            "100",
            "2147483647",
            "2147483648",
            "9" * 19,
            "1" + "0" * 40,
        ]
    )
    fraction = rng.choice(["", "", ".0", ".5", ".001", ".499999999999", ".994", ".995"])
    exponent = (
        rng.choice(["", "", "", "e0", "E+1", "e-2", "e300", "e-300"])
        if len(integer_part + fraction) < 15
        else ""
    )
    return rng.choice(["", "", "-"]) + integer_part + fraction + exponent


def random_value(rng, depth=0):
    kind = rng.randrange(6 if depth < 3 else 4)
    if kind < 4:
        return (
            random_number(rng)
            if kind < 2
            else rng.choice([*STRINGS, "null", "true", "false"])
        )
    values = [random_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    if kind == 4:
        return "[" + ",".join(values) + "]"
    return (
        "{"
        + ",".join(
            f"{rng.choice(STRINGS + LONE_SURROGATES)}:{value}" for value in values
        )
        + "}"
    )


@pytest.fixture(scope="module")
def values():
    """Return (JSON text, parsed value) pairs, with numbers parsed as Decimal."""
    rng = random.Random(9)
    texts = sorted({random_value(rng) for _ in range(6000)})
    return [
        (text, json.loads(text, parse_int=Decimal, parse_float=Decimal))
        for text in texts
    ]


def append_json_field(document, key, value_json):
    return f'{document[:-1]}, "{key}": {value_json}}}'


def round_to_int32(number):
    rounded = int(number.to_integral_value(ROUND_HALF_UP))
    return rounded if -(2**31) <= rounded < 2**31 else None


def test_fuzz_submission_field(spark, tables, values):
    rows = [
        {"received_at": START, "payload": append_json_field(payload(), "sector", text)}
        for text, _ in values
    ]
    result = collect_sorted_tuples(
        intake.ingest_json(spark, tables(submissions=rows)),
        "ingest_id",
        "status",
        "sector",
    )
    for (text, value), (_, *actual) in zip(values, result, strict=True):
        assert actual == (
            ["accepted", value]
            if isinstance(value, str | None)
            else ["quarantined", None]
        ), text


def test_fuzz_verifier_score(spark, tables, values):
    rows = [
        make_reply(f'{{"data": {{"score": {text}}}}}', email=f"{n:05}")
        for n, (text, _) in enumerate(values)
    ]
    result = collect_sorted_tuples(
        providers.email_verdicts(spark, tables(verify_replies=rows)).drop("status")
    )
    for (text, value), (_, *actual) in zip(values, result, strict=True):
        expected = (
            [value >= 70, round_to_int32(value), False]
            if isinstance(value, Decimal)
            else [False, 0, True]
        )
        assert actual == expected, text


def test_fuzz_sub_score(spark, tables, values):
    rows = [
        make_reply(append_json_field(make_score_body(), "fit_score", text), ingest_id=n)
        for n, (text, _) in enumerate(values)
    ]
    result = collect_sorted_tuples(
        providers.parse_scores(spark, tables(score_replies=rows)),
        "ingest_id",
        "fit_score",
        "storable",
    )
    for (text, value), (_, *actual) in zip(values, result, strict=True):
        is_numeric = isinstance(value, Decimal) or re.fullmatch(r'"[+-]?\d+"', text)
        expected_score = round_to_int32(Decimal(value)) if is_numeric else None
        assert actual == [
            expected_score,
            expected_score is not None or value is None,
        ], text


def test_fuzz_pending_insert_columns(spark, tables, values):
    columns = ("email_status", "hunter_score", "mbv_score", "mx_found")
    bodies = [
        "{" + ",".join(f'"{column}": {text}' for column in columns) + "}"
        for text, _ in values
    ]
    data_dir = tables(
        pending_writes=[write("insert", "validations", body) for body in bodies]
    )
    violations = {
        (write_id, column): rule
        for write_id, _, column, rule in collect_sorted_tuples(
            maintenance.check_rows(spark, data_dir)
        )
    }

    def get_violated_rule(has_valid_type, in_range=True):
        return (
            "wrong_type" if not has_valid_type else None if in_range else "out_of_range"
        )

    for write_id, (text, value) in enumerate(values, 1):
        is_numeric = isinstance(value, Decimal)
        expected = [
            get_violated_rule(isinstance(value, str)),
            get_violated_rule(
                re.fullmatch(r"-?\d+", text),
                is_numeric and round_to_int32(value) is not None,
            ),
            get_violated_rule(
                is_numeric, is_numeric and abs(value) < Decimal("99.995")
            ),
            get_violated_rule(isinstance(value, bool)),
        ]
        actual = [violations.get((write_id, column)) for column in columns]
        assert actual == ([None] * 4 if value is None else expected), text


def test_fuzz_entire_document(spark, tables, values):
    data_dir = tables(
        score_replies=[
            make_reply(text, ingest_id=n) for n, (text, _) in enumerate(values)
        ],
        pending_writes=[
            write("insert", "enrichments", f'{{"tech_stack": {text}}}')
            for text, _ in values
        ],
    )
    assert providers.parse_scores(spark, data_dir).filter("fallback").count() == len(
        values
    )
    assert maintenance.load_pending_rows(spark, data_dir).filter(
        "outcome = 'loaded'"
    ).count() == len(values)
