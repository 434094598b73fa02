"""DuckDB SQL equivalents of the text functions, for the reference queries that jobs are tested against."""

_WHITE_SPACE = r"[\pZ\t-\r\x1c-\x1f\x{85}]+"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITE_SPACE}|{_WHITE_SPACE}$', '', 'g')"


def lower_sql(text: str) -> str:
    """Return SQL that lowercases text. DuckDB maps letters one-to-one, so dotted I and final sigma are special-cased."""
    final_sigma = (
        rf"regexp_replace({text}, '([\p{{Lu}}\p{{Ll}}])Σ($|[^\pL.:''])', '\1ς\2', 'g')"
    )
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def normalize_text_sql(text: str) -> str:
    return lower_sql(strip_sql(text))


def well_formed(email: str) -> str:
    address = strip_sql(email)
    local_part = f"split_part({address}, '@', 1)"
    domain = f"split_part({address}, '@', 2)"
    return rf"""coalesce(
        length({address}) <= 254 AND len(string_split({address}, '@')) = 2 AND length({local_part}) <= 64
        AND list_bool_and([regexp_full_match(run, '[\pL0-9!#$%&''*+/=?^_`{{|}}~-]+')
                           FOR run IN string_split({local_part}, '.')])
        AND list_bool_and([length(part) <= 63 AND regexp_full_match(part, '[\pL0-9]([\pL0-9-]*[\pL0-9])?')
                           FOR part IN string_split({domain}, '.')])
        AND regexp_matches({domain}, '\..*\pL$'), false)"""


def normalize_intake_email_sql(email: str) -> str:
    address = strip_sql(email)
    return f"split_part({address}, '@', 1) || '@' || " + lower_sql(
        f"split_part({address}, '@', 2)"
    )


def json_object(text: str) -> str:
    """Return SQL that casts the text to JSON if it is an object, and yields null otherwise."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


def json_string(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, {path}) = 'VARCHAR' THEN json_extract_string({document}, {path}) END"


def name_based_uuid(namespace: str, source_id: str) -> str:
    digest = f"md5('{namespace}:' || {source_id})"
    return (
        f"{digest}[1:8] || '-' || {digest}[9:12] || '-3' || {digest}[14:16] "
        f"|| '-8' || {digest}[18:20] || '-' || {digest}[21:32]"
    )


def latest(table: str, timestamp_col: str) -> str:
    """Return a subquery that selects the latest row for each lead."""
    order_by = f"{timestamp_col} DESC NULLS LAST, id DESC"
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY {order_by}) = 1)"


def exact_mean(value: str) -> str:
    tenths = f"sign(sum({value})) * ((20 * abs(sum({value})) + count({value})) // (2 * nullif(count({value}), 0)))"
    return f"CAST(CAST({tenths} AS DECIMAL(12, 0)) * 0.1 AS DECIMAL(11, 1))"
