"""Validation and normalisation of email addresses, names and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.text import fold, matches_fully, or_empty, strip

# Email grammar: dot-separated atoms before the '@' and domain labels after it, in any Unicode script.
_ATOM_PATTERN = r"[\p{L}0-9!#$%&'*+/=?^_`{|}~-]++"
_DOMAIN_LABEL_PATTERN = r"(?!-)[\p{L}0-9-]{1,63}+(?<!-)"
_EMAIL_PATTERN = rf"(?=.{{1,254}}+\z)(?=[^@]{{1,64}}+@){_ATOM_PATTERN}(?:\.{_ATOM_PATTERN})*+@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++(?<![0-9])"

# The CRM accepts French numbers only, formatted with this country code and no plus sign.
COUNTRY_CODE = "33"


def is_well_formed_email(email: Column | str) -> Column:
    """Return whether the trimmed text is a valid email address for intake; false for null."""
    return F.coalesce(matches_fully(strip(email), _EMAIL_PATTERN), F.lit(False))


def normalize_intake_email(email: Column | str) -> Column:
    """Normalise a well-formed address. Only the domain is lowercased, as the local part may be case-sensitive."""
    address = strip(email)
    return F.concat(
        F.substring_index(address, "@", 1),
        F.lit("@"),
        F.lower(F.substring_index(address, "@", -1)),
    )


def normalize_contact_email(email: Column | str) -> Column:
    """Return the trimmed, lowercased address used as the CRM contact key, or null if it has no '@'."""
    return F.when(F.contains(email, F.lit("@")), fold(email))


def email_domain(email: Column | str) -> Column:
    """Return the normalised domain after the last '@', or null if there is no '@'."""
    return F.substring_index(normalize_contact_email(email), "@", -1)


def clean_first_name(name: Column | str) -> Column:
    return strip(or_empty(name))


def clean_last_name(name: Column | str) -> Column:
    return F.upper(strip(or_empty(name)))


def clean_phone(phone: Column | str) -> Column:
    """Normalise a French phone number to digits with the country code; return '' for anything else.

    In a national number (ten digits starting with 0), the country code replaces the leading zero.
    Digits that already start with the country code are left unchanged.
    """
    digits = F.regexp_replace(or_empty(phone), r"\P{Nd}+", "")
    international = F.regexp_replace(digits, r"^0(?=.{9}$)", COUNTRY_CODE)
    return F.regexp_extract(international, rf"^{COUNTRY_CODE}.*", 0)
