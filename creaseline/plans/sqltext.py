"""Shared fragments of the DuckDB statements that restate what each job returns.

The statements run over the raw tables registered as views under their own
names; tests compare each job with its statement.
"""

from __future__ import annotations


def r2(num: str, den: str) -> str:
    """Half-up rounding of num/den to 2 decimals with integer arithmetic."""
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST((200 * CAST({num} AS HUGEINT) + ({den})) // (2 * CAST({den} AS HUGEINT)) "
        f"AS DOUBLE) / 100 END)"
    )


def r2_pct(part: str, whole: str) -> str:
    return r2(f"100 * CAST({part} AS HUGEINT)", whole)


# Distinct deliveries of matches that have a match row.
DELIVERIES = "d AS (SELECT DISTINCT * FROM ball_by_ball WHERE ID IN (SELECT match_number FROM match_info))"

# Gold legal-ball rule on a lower-cased extra type.
LEGAL_GOLD = "coalesce(NOT (lower(ExtraType) LIKE 'wide%' OR regexp_matches(lower(ExtraType), '^no.*ball')), true)"

LEGAL_MODEL = "coalesce(NOT regexp_matches(lower(ExtraType), 'wide|no.?ball'), true)"

BOWLER_WICKET = (
    "coalesce(IsWicketDelivery = 1 AND Kind IS NOT NULL AND Kind NOT IN "
    "('run out', 'retired hurt', 'obstructing the field'), false)"
)

MATCHUP_DISMISSAL = (
    "coalesce(IsWicketDelivery = 1 AND PlayerOut = Batter AND (Kind IS NULL OR lower(Kind) NOT IN "
    "('run out', 'retired hurt', 'obstructing the field')), false)"
)


def label_key(col: str) -> str:
    return f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


def strip_ws(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def canonical(col: str, kind: str, keep: str = "trimmed") -> str:
    """Canonical name of a label through the alias dictionary (scalar subquery)."""
    fallback = strip_ws(col) if keep == "trimmed" else col
    return (
        f"coalesce((SELECT min(a.canonical) FROM name_aliases a WHERE a.kind = '{kind}' "
        f"AND a.label = {label_key(col)}), {fallback})"
    )
