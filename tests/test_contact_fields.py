"""Test contact normalization against Python reference implementations, using synthetic and malformed text."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from leadflow.functions.contact_fields import (
    normalize_intake_email,
    is_well_formed_email,
)
from leadflow.operators.contacts import normalize_contacts
from tests.support import make_arrow_table, collect_dicts

EDGE_CASE_CHARS = (
    "aZéßİıΣσǆŉ张😀 \t\r\n\x1c\x1f\x85\xa0\u2003\u3000\u200b\ufeff\0@.-+'0339٣𝟑²"
)

PHONE_CASES = {
    None: "",
    "n/a": "",
    "06 39 98 12 34": "33639981234",
    "+33 6 39 98 12 34": "33639981234",
    "+33 (0)6 39 98 12 34": "330639981234",
    "0033 6 39 98 12 34": "",
    "0033123456": "33033123456",
    "33": "33",
    "639981234": "",
    "+1 202 555 0100": "",
    "33 ١٢": "33١٢",
    "0𝟑23456789": "33𝟑23456789",
    "٠639981234": "",
}


def cleaned(spark, texts):
    columns = ("email", "first_name", "last_name", "phone")
    return normalize_contacts(
        spark.createDataFrame(
            make_arrow_table("leads", [dict.fromkeys(columns, t) for t in texts])
        )
    )


def reference_normalize_phone(text):
    digits = "".join(filter(str.isdecimal, text))
    if len(digits) == 10 and digits[0] == "0":
        digits = "33" + digits[1:]
    return digits if digits[:2] == "33" else ""


def reference_is_valid_email(text):
    def has_only_allowed_chars(part, extra_chars):
        return part and all(
            char.isalpha() or char in "0123456789" + extra_chars for char in part
        )

    address = text.strip()
    if len(address) > 254 or address.count("@") != 1:
        return False
    local_part, domain = address.split("@")
    labels = domain.split(".")
    return (
        len(local_part) <= 64
        and all(
            has_only_allowed_chars(atom, "!#$%&'*+/=?^_`{|}~-")
            for atom in local_part.split(".")
        )
        and len(labels) > 1
        and all(
            has_only_allowed_chars(label, "-")
            and len(label) <= 63
            and label == label.strip("-")
            for label in labels
        )
        and domain[-1].isalpha()
    )


def test_normalizes_phone_formats(spark):
    assert [row["phone"] for row in collect_dicts(cleaned(spark, PHONE_CASES))] == list(
        PHONE_CASES.values()
    )


def test_nulls_become_empty_strings_except_email(spark):
    expected = {"email": None, "first_name": "", "last_name": "", "phone": ""}
    assert collect_dicts(cleaned(spark, [None]).drop("lead_id")) == [expected]


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=14), min_size=30, max_size=30))
def test_normalization_matches_reference_and_is_idempotent(spark, texts):
    normalized_df = cleaned(spark, texts)
    expected = [
        (t.strip().lower(), t.strip(), t.strip().upper(), reference_normalize_phone(t))
        for t in texts
    ]
    assert [tuple(row.values())[1:] for row in collect_dicts(normalized_df)] == expected
    assert collect_dicts(normalize_contacts(normalized_df)) == collect_dicts(
        normalized_df
    )


def test_email_validation_matches_reference(spark):
    rng = random.Random(1)
    tokens = [
        "a",
        "a",
        "a",
        "B",
        "é",
        "张",
        "𐐀",
        "İ",
        "7",
        ".",
        "-",
        "+",
        "_",
        "@",
        " ",
        "\n",
        "٣",
        "\u0301",
        '"',
        "",
    ]

    def random_part():
        return "".join(rng.choices(tokens, k=rng.randint(1, 3)))

    emails = [f"{random_part()}@{random_part()}.{random_part()}" for _ in range(15_000)]
    emails += [
        "",
        "@",
        "a@b",
        "a@b.c.d",
        "a@b..c",
        "a@b.c.7",
        "a@7.7c",
        "a." * 20000 + "a@b.c",
    ]
    for letter in ("a", "𐐀"):
        emails += [f"{letter * size}@b.c" for size in (64, 65)]
        emails += [f"a@{letter * size}.c" for size in (63, 64)] + [
            f"a@b.{letter * size}" for size in (63, 64)
        ]
        emails += [
            f" {letter * 64}@{'b' * 63}.{'c' * 63}.{'d' * size}\t" for size in (61, 62)
        ]

    leads_df = spark.createDataFrame(
        make_arrow_table("leads", [{"email": email} for email in emails])
    )
    results = leads_df.select(
        "email", is_well_formed_email("email"), normalize_intake_email("email")
    ).collect()
    assert 300 < sum(is_valid for _, is_valid, _ in results) < 4000
    for email, is_valid, normalized_email in results:
        assert is_valid == reference_is_valid_email(email), email
        if is_valid:
            local_part, domain = email.strip().split("@")
            assert normalized_email == f"{local_part}@{domain.lower()}"
