"""Prompt templates for the research service and the scoring model."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.scoring import TIER_A_MIN_SCORE, TIER_B_MIN_SCORE

# Request limits: tokens per response, and code points of research context passed to the scoring model.
RESEARCH_MAX_TOKENS = 600
SCORING_MAX_TOKENS = 400
SCORING_CONTEXT_LENGTH = 600

# Substituted for null fields when rendering a prompt.
NULL_PLACEHOLDER = "None"

RESEARCH_TEMPLATE = (
    "Write a short, factual briefing for a salesperson about this company: {company}\n"
    "Give an overview of its business, its news of the last six months, "
    "the technology it is known to use and the key challenges it faces."
)

SCORING_TEMPLATE = (
    "Assess how promising this business contact is as a sales lead.\n\n"
    "Contact: {full_name}\nJob: {role}\nEmployer: {company}\nIndustry: {sector}\nResearch notes: {context}\n\n"
    "Answer with JSON only: one object with exactly these keys. "
    '"score", "fit_score", "intent_score" and "timing_score" are integers from 0 to 100. '
    f'"tier" is A for a score from {TIER_A_MIN_SCORE}, B from {TIER_B_MIN_SCORE} to {TIER_A_MIN_SCORE - 1} '
    f"and C below {TIER_B_MIN_SCORE}. "
    '"rationale" explains the score in two sentences. '
    '"personalization_hook" is one concrete fact to open a first email with.'
)


def render(template: str) -> Column:
    """Replace each ``{name}`` placeholder with the column of that name. Values are inserted verbatim."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field_name:
            parts.append(F.coalesce(field_name, F.lit(NULL_PLACEHOLDER)))
    return F.concat(*parts)
