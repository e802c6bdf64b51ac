"""Constants and configurable rules for the analysis."""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass

# Team label of the summary entry at the end of a cap history.
TOTAL = "Total"
# Placeholder for the winner and loser of a tied game.
TIE = "TIE"
# Position and player labels of the ledger row for cap not attributed to any player: veterans, dead money, unused.
VDU = "VDU"
VDU_PLAYER = "vet_deadcap_other_alloc"
# The position groups that the lookups map raw positions to.
POSITIONS = ("DB", "DL", "K", "LB", "LS", "OL", "P", "QB", "RB", "TE", "WR")
# Tolerance for comparing shares, since floating-point sums depend on summation order.
SHARE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rules:
    """Settings that affect the results. Every job that depends on one takes a ``rules`` argument.

    Attributes:
        first_year: the first season in the analysis.
        last_year: the last season in the analysis.
        league_size: the number of teams, used to convert a team cap share to a league cap share.
        default_pick_value: the fallback value for picks missing from the value chart.
        team_aliases: (former name, current name) pairs for franchises in the contract feed.
        game_type: the game type included in the standings.
        tie_weight: the fraction of a win credited for a tie.
        audit_skip_year: the signing year excluded from the audit because its contracts are too new to have a history.
        split_within_team: split a player's charges within each team, not across all teams that paid them that year.
        drop_unplayed: exclude games with no result from the standings by abbreviation instead of counting them as ties.
        held_out_years: the number of final seasons held out from training and used to test predictions.
    """

    first_year: int = 2013
    last_year: int = 2024
    league_size: int = 32
    default_pick_value: float = 190.0
    team_aliases: tuple[tuple[str, str], ...] = (
        ("Redskins", "Commanders"),
        ("Washington", "Commanders"),
    )
    game_type: str = "REG"
    tie_weight: float = 0.5
    audit_skip_year: int = 2025
    split_within_team: bool = False
    drop_unplayed: bool = False
    held_out_years: int = 2

    def __post_init__(self) -> None:
        if not 1000 <= self.first_year <= self.last_year <= 9999:
            raise ValueError(
                f"{self.first_year} to {self.last_year} is not a range of four-digit years"
            )
        if self.league_size < 1:
            raise ValueError(f"a league cannot have {self.league_size} teams")

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def last_training_year(self) -> int:
        return self.last_year - self.held_out_years

    @property
    def fingerprint(self) -> str:
        """A short hash of the non-default values only, so adding a rule does not change existing fingerprints."""
        overrides = {
            name: value
            for name, value in asdict(self).items()
            if value != getattr(STANDARD, name)
        }
        return hashlib.sha256(
            json.dumps(overrides, sort_keys=True).encode()
        ).hexdigest()[:12]


STANDARD = Rules()
