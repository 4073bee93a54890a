"""Cricket rules as column expressions.

Two legal-ball rules coexist on purpose: Gold tables anchor the wide and no-ball
patterns at the start of the lower-cased extra type, the chase model searches
anywhere, so a compound label such as 'byes, noballs' is legal for Gold and not
for the model. A null extra type is always legal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dismissal kinds not credited to the bowler.
NOT_BOWLER_WICKETS = ("run out", "retired hurt", "obstructing the field")

# Innings shape: legal balls per innings and wickets per side.
INNINGS_BALLS = 120
INNINGS_WICKETS = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def legal_gold(extra_type="ExtraType") -> Column:
    """Not a wide or no-ball by the Gold rule (anchored at the start, no trimming)."""
    low = F.lower(_col(extra_type))
    illegal = low.startswith("wide") | low.rlike("^no.*ball")
    return F.coalesce(~illegal, F.lit(True))


def legal_model(extra_type="ExtraType") -> Column:
    """Not a wide or no-ball by the model rule (pattern anywhere)."""
    low = F.lower(_col(extra_type))
    return F.coalesce(~low.rlike("wide|no.?ball"), F.lit(True))


def bowler_wicket(is_wicket="IsWicketDelivery", kind="Kind") -> Column:
    """A wicket credited to the bowler: kind known and not excluded (case-sensitive)."""
    k = _col(kind)
    return F.coalesce((_col(is_wicket) == 1) & k.isNotNull() & ~k.isin(*NOT_BOWLER_WICKETS), F.lit(False))


def runs_conceded(extra_type="ExtraType", total="TotalRun", extras="ExtrasRun") -> Column:
    """The runs of a ball that count against the bowler: all but byes and leg byes."""
    low = F.lower(_col(extra_type))
    byes = F.coalesce(low.startswith("legbye") | low.startswith("bye"), F.lit(False))
    return F.when(byes, _col(total) - _col(extras)).otherwise(_col(total))


def matchup_dismissal(is_wicket="IsWicketDelivery", player_out="PlayerOut", batter="Batter", kind="Kind") -> Column:
    """The striker dismissed, kind unknown or not excluded (case-insensitive)."""
    k = F.lower(_col(kind))
    ok_kind = k.isNull() | ~k.isin(*NOT_BOWLER_WICKETS)
    return F.coalesce((_col(is_wicket) == 1) & (_col(player_out) == _col(batter)) & ok_kind, F.lit(False))


def phase_of(over, low) -> Column:
    """Innings phase of an over number; cuts 5/14 when overs start at 0, else 6/15."""
    o = _col(over)
    zero_based = _col(low) == 0
    pp = F.when(zero_based, 5).otherwise(6)
    mid = F.when(zero_based, 14).otherwise(15)
    return F.when(o <= pp, "Powerplay").when(o <= mid, "Middle").otherwise("Death")
