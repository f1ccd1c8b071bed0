"""Business rules for a run: eligibility criteria, regional ownership and match thresholds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

# The state, territory and military postal codes in each sub-region.
SUB_REGIONS = {
    "Pacific": ("AK", "ID", "NV", "HI", "OR", "WA", "AZ", "CA"),
    "Rockies": ("WY", "MT", "NM", "UT", "CO", "TX"),
    "Bridges & Tunnels": ("CT", "NJ"),
    "NY": ("NY",),
    "Breadbasket": ("KS", "AR", "OK", "MO"),
    "Upper Midwest": ("SD", "ND", "IA", "NE", "MN", "WI", "IL"),
    "FL": ("FL",),
    "The Bayou": ("GU", "JA", "AE", "FT", "PR", "AA", "VI", "NA", "MS", "LA", "AL"),
    "The Rust Belt": ("MI", "IN", "OH"),
    "Allegany": ("WV", "KY", "TN", "PA"),
    "Outer Banks": ("SC", "NC", "GA"),
    "Boston & The Beltway": ("DC", "VT", "ME", "NH", "RI", "DE", "MD", "MA", "VA"),
}


@dataclass(frozen=True)
class Rules:
    """Run configuration that an operations team may want to change.

    The run date is configured rather than read from the system clock, so reruns are reproducible.
    The CLI defaults it to today.
    """

    run_date: date = date(2024, 1, 15)

    # Worklist eligibility. String comparisons ignore case and trailing spaces.
    min_days_left: int = 2
    open_statuses: Sequence[str] = ("Unscheduled", "PNP Released", "Escalated")
    denied_methods: Sequence[str] = (
        "Vendor",
        "Vendor - Onsite",
        "Vendor - Partner",
        "Vendor - Remote",
    )
    denied_method_prefix: str = "HIH"
    audit_types: Sequence[str] = (
        "Medicare Risk",
        "Medicaid Risk",
        "RADV",
        "HEDIS",
        "ACA",
    )
    denied_project_suffix: str = "Digital Direct"
    ignored_note_types: Sequence[str] = ("114", "115", "116")
    denied_pnp_codes: Sequence[str] = (
        "PNP007",
        "PNP011",
        "PNP024",
        "PNP026",
        "PNP027",
        "PNP028",
        "PNP039",
        "PNP042",
        "PNP051",
    )

    # Regional ownership: the states and owner of each sub-region.
    sub_regions: Mapping[str, Sequence[str]] = field(default_factory=SUB_REGIONS.copy)
    default_sub_region: str = "The Bayou"
    owners: Mapping[str, str] = field(
        default_factory=lambda: {name: f"Owner {name}" for name in SUB_REGIONS}
    )

    # Site directory settings. File patterns are case-sensitive, and * matches any text.
    snapshot_pattern: str = "directory_*.xlsx"
    workbook_pattern: str = "office_*.xlsx"
    sites_sheet: str = "Sites"
    handling_sheet: str = "Handling"
    barred_codes: Sequence[str] = ("SH07", "SH09")

    # The current snapshot is considered incomplete if it skips a volume number, or if a sheet has
    # less than this fraction of its row count in the previous snapshot. That fails the run if
    # `require_all_volumes` is set, and emits a warning otherwise.
    least_row_share: float = 0.9
    require_all_volumes: bool = False

    # Separator between a site's two address lines. Directory addresses use a space, so with the
    # default, identical two-line addresses score just under 100.
    line_separator: str = ""

    # The minimum score of each confidence tier, in descending order.
    cutoffs: Sequence[int] = (95, 90, 85)

    def __post_init__(self) -> None:
        cutoffs = list(self.cutoffs)
        in_range = all(cutoff in range(1, 101) for cutoff in cutoffs)
        if not cutoffs or not in_range or cutoffs != sorted(set(cutoffs), reverse=True):
            raise ValueError(
                f"cutoffs must be falling whole numbers from 1 to 100: {cutoffs}"
            )
        if not 0 <= self.least_row_share <= 1:
            raise ValueError(
                f"least_row_share must be from 0 to 1: {self.least_row_share}"
            )
        states = [
            state.upper() for states in self.sub_regions.values() for state in states
        ]
        if len(states) != len(set(states)):
            raise ValueError("a state is listed in sub_regions more than once")

    @property
    def cutoff(self) -> int:
        """The minimum score for a match."""
        return self.cutoffs[-1]

    @property
    def tiers(self) -> dict[str, int]:
        """A mapping of tier name to minimum score, highest tier first."""
        tiers = {f"Match_{self.cutoffs[0]}_and_Above": self.cutoffs[0]}
        for upper, lower in zip(self.cutoffs, self.cutoffs[1:]):
            tiers[f"Match_{lower}_to_{upper - 1}"] = lower
        return tiers


DEFAULT_RULES = Rules()
