"""Build an adversarial copy of the sample tables with synthetic hot keys, timestamp ties, nulls, extremes and duplicates."""

import json
import random
from datetime import datetime

from tests.support import INPUT_TABLES, read_rows, make_verification_body, write_tables

NON_NULL_COLUMNS = {
    "submissions": {"ingest_id", "received_at"},
    "csv_lines": {"line_id", "file_name", "line_no", "uploaded_at", "line_text"},
    "verify_replies": {"reply_id", "email", "fetched_at"},
    "enrich_replies": {"reply_id", "company", "fetched_at"},
    "score_replies": {"reply_id", "ingest_id", "fetched_at"},
    "leads": {"id", "lead_id", "full_name"},
    "campaigns": {"id", "campaign_id", "name"},
    "pending_writes": {"write_id", "queued_at", "operation", "table_name"},
}

REDELIVERY_KEYS = {"submissions": "ingest_id", "pending_writes": "write_id"}

EXTREME_TEXTS = [
    "",
    " ",
    "*",
    "@",
    "\0",
    'a\r\n"b;',
    "\u3000x@y\x1f",
    "%s{x}\\",
    "😀" * 300,
    "ab " * 2000,
    "#@",
    "[]",
]
EXTREME_INTS = [-(2**31), -1, 0, 101, 2**31 - 1]
EXTREME_TIMES = [
    datetime.min,
    datetime(1582, 10, 10),
    datetime(2025, 3, 9, 2, 30),
    datetime.max,
]
EXTREME_VALUES_BY_COLUMN = {
    **dict.fromkeys(
        ["email", "company", "sector", "first_name", "tier", "tech_stack", "body"],
        EXTREME_TEXTS,
    ),
    **dict.fromkeys(["score", "fit_score", "hunter_score", "latency_ms"], EXTREME_INTS),
    **dict.fromkeys(
        ["received_at", "fetched_at", "scored_at", "sent_at", "replied_at"],
        EXTREME_TIMES,
    ),
}

HOT_EMAIL = "hot@crowd.example"
HOT_COMPANY = "Crowd Industries"


def write_adversarial_copy(source_dir, output_dir):
    rng = random.Random(7)
    tables = {name: read_rows(source_dir, name) for name in INPUT_TABLES}
    # Redeliveries must be exact duplicates, so deduplicate before mutating rows and add duplicates back afterwards.
    for name, key in REDELIVERY_KEYS.items():
        tables[name] = list({row[key]: row for row in tables[name]}.values())
    hot_lead_id, hot_validation_lead_id = (
        row["lead_id"] for row in tables["leads"][:2]
    )
    hot_campaign_id = next(
        row["campaign_id"] for row in tables["campaigns"] if row["status"] == "active"
    )

    def inject_skew(table, fraction=1 / 3, tie_column=None, **values):
        sampled_rows = [row for row in tables[table] if rng.random() < fraction]
        for row in sampled_rows:
            row.update(values)
            if tie_column and rng.random() < 0.5:
                row[tie_column] = sampled_rows[0][tie_column]

    for row in tables["submissions"]:
        if rng.random() < 1 / 3:
            row["payload"] = json.dumps(
                {
                    "full_name": "Hot",
                    "email": HOT_EMAIL,
                    "company": HOT_COMPANY,
                    "role": "",
                }
            )
    inject_skew(
        "verify_replies",
        tie_column="fetched_at",
        email=HOT_EMAIL,
        body=make_verification_body(),
    )
    inject_skew("enrich_replies", tie_column="fetched_at", company=HOT_COMPANY)
    inject_skew(
        "score_replies",
        tie_column="fetched_at",
        ingest_id=tables["score_replies"][0]["ingest_id"],
    )
    inject_skew("leads", tie_column="created_at", email=f" {HOT_EMAIL.upper()}")
    inject_skew("leads", company=HOT_COMPANY)
    inject_skew("leads", fraction=0.1, phone="01 23 45 67 89")
    inject_skew("scores", tie_column="scored_at", lead_id=hot_lead_id)
    inject_skew(
        "validations", tie_column="validated_at", lead_id=hot_validation_lead_id
    )
    inject_skew("validations", fraction=0.002, lead_id=hot_lead_id)
    inject_skew("enrichments", tie_column="enriched_at", lead_id=hot_lead_id)
    inject_skew("campaign_leads", tie_column="sent_at", lead_id=hot_lead_id)
    inject_skew("campaign_leads", campaign_id=hot_campaign_id)
    inject_skew(
        "pending_writes",
        tie_column="queued_at",
        lead_id=hot_lead_id,
        campaign_id=hot_campaign_id,
    )
    inject_skew("pending_writes", fraction=0.02, lead_id=hot_validation_lead_id)

    for name, rows in tables.items():
        nullable_columns = sorted(set(rows[0]) - NON_NULL_COLUMNS.get(name, {"id"}))
        extreme_columns = sorted(set(rows[0]) & set(EXTREME_VALUES_BY_COLUMN))
        for row in rows:
            row.update(
                {
                    column: rng.choice(EXTREME_VALUES_BY_COLUMN[column])
                    for column in extreme_columns
                    if rng.random() < 0.02
                }
            )
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.04}
            )
    for name in REDELIVERY_KEYS:
        tables[name] += rng.sample(tables[name], 50) + [tables[name][5]] * (
            len(tables[name]) // 2
        )
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, tables)
