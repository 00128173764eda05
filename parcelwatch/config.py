"""Run parameters of the enforcement report.

Every filter value that decides which licenses, requests and complaints count
lives here, in one frozen object, so a run is fully described by its
``ReportConfig`` and two runs with equal configs read the same rows.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field, replace

# License types that make a property "of concern" (exact, case-sensitive).
LICENSE_TYPES = (
    "Motor Vehicle Repair / Retail Mobile Dispensing",
    "Hazardous Materials",
    "Auto Wrecking / Junk Yard",
)

# License statuses reported as count columns; other statuses count nowhere.
LICENSE_STATUSES = ("Active", "Closed", "Expired", "Inactive", "Revoked")

# Order of the fifteen type-by-status columns in the published report.
REPORT_TYPE_STATUS_ORDER = (
    ("Motor Vehicle Repair / Retail Mobile Dispensing", "Inactive"),
    ("Motor Vehicle Repair / Retail Mobile Dispensing", "Active"),
    ("Hazardous Materials", "Expired"),
    ("Motor Vehicle Repair / Retail Mobile Dispensing", "Expired"),
    ("Hazardous Materials", "Active"),
    ("Hazardous Materials", "Inactive"),
    ("Auto Wrecking / Junk Yard", "Inactive"),
    ("Hazardous Materials", "Closed"),
    ("Auto Wrecking / Junk Yard", "Active"),
    ("Auto Wrecking / Junk Yard", "Revoked"),
    ("Motor Vehicle Repair / Retail Mobile Dispensing", "Closed"),
    ("Auto Wrecking / Junk Yard", "Expired"),
    ("Motor Vehicle Repair / Retail Mobile Dispensing", "Revoked"),
    ("Auto Wrecking / Junk Yard", "Closed"),
    ("Hazardous Materials", "Revoked"),
)

# Parcel id marking a retired parcel; such licenses are left out.
RETIRED_PARCEL = "RETIRED"

# Public service-request types that may concern licensing and inspections (28 values).
SERVICE_NAMES = (
    "Abandoned Vehicle",
    "Building Dangerous",
    "Building Force",
    "Complaint (Streets)",
    "Construction Complaints",
    "Dangerous Building Complaint",
    "Dangerous Sidewalk",
    "Dumpster Violation",
    "Fire Residential or Commercial",
    "Fire Safety Complaint",
    "Fire_Safety_Complaint",
    "Illegal Dumping",
    "LI Escalation",
    "License Complaint",
    "License_Complaint",
    "Maintenance Complaint",
    "Maintenance Residential or Commercial",
    "Miscellaneous",
    "Other (Streets)",
    "Other Dangerous",
    "Right-of-Way",
    "Rubbish/Recyclable Material Collection",
    "Sanitation / Dumpster Violation",
    "Sanitation Violation",
    "Vacant House or Commercial",
    "Vacant Lot Clean-Up",
    "Zoning Business",
    "Zoning Residential",
)

# Complaint codes that suggest auto-related or hazardous activity at a property.
INDICATOR_CODES = (
    "HAZARDOUS MATERIAL",
    "SCRAP YARD",
    "ILLEGAL BUSINESS",
    "NUISANCE PROPERTY UNIT",
)

# Complaint codes left out of the analysis, mostly residential (40 values).
EXCLUDED_CODES = (
    "BLOCKED DRAIN COMMERCIAL",
    "BLOCKED DRAIN RESIDENTIAL",
    "BOARDING OR ROOMING HOUSE",
    "BOARDING/ROOMING HOUSE",
    "BUGS OR MICE",
    "DAY CARE COMMERCIAL",
    "DAYCARE CENTER COMMERCIAL",
    "DECK CONSTRUCTION",
    "DEMOLITION COMPLAINTS",
    "DRAINAGE MAINTENANCE RESIDENTIAL TO HCEU",
    "FIRE SAFETY COMPLAINT ASSEMBLY SPACE",
    "FIRE SAFETY COMPLAINT HIGH RISE",
    "FIRE SAFETY COMPLAINT MULTI FAMILY DWELLING",
    "GRAFFITI",
    "HIGH GRASS OR WEEDS RESIDENTIAL",
    "INFESTATION RESIDENTIAL",
    "LEAD ABATEMENT HEALTH DEPT",
    "LICENSE RESIDENTIAL",
    "MAINTENANCE RESIDENTIAL",
    "NO HEAT",
    "NO RENTAL LICENSE",
    "OCCUPIED RESIDENCE WITHOUT HEAT",
    "PLASTIC BAG COMPLAINT",
    "PROPERTY MAINTENANCE HIGH WEEDS",
    "REDEVELOPMENT AUTHORITY - VACANT HOUSE CONDEMNATION",
    "RESIDENTIAL STRUCTURAL ASSESSMENT",
    "ROOF LEAK RESIDENTIAL",
    "SIGNAGE",
    "SPECIAL MAINTENANCE RESIDENTIAL",
    "SPECIAL VACANT HOUSE",
    "SPECIAL VACANT LOT RESIDENTIAL",
    "STAGNANT POOL WATER",
    "TREE DANGEROUS",
    "TREE DANGEROUS OCCUPIED",
    "TREE FALLING SPECIFY AREA OF PROPERTY",
    "VACANT HOUSE",
    "VACANT HOUSE RESIDENTIAL",
    "VACANT LOT RESIDENTIAL",
    "VENDOR COMPLAINT",
    "WATER IN BASEMENT RESIDENTIAL",
)

# Violation priority labels reported as columns, sorted by name.
PRIORITIES = ("HAZARDOUS", "IMMINENTLY DANGEROUS", "NON HAZARDOUS", "STANDARD", "UNSAFE")


def column_label(text: str) -> str:
    """Column name for a category label: each run of blanks and slashes becomes '_'."""
    return re.sub(r"[ /]+", "_", text)


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one report run.

    ``as_of`` is the run date; the look-back covers ``lookback_days`` days
    before its midnight, inclusive, with no upper bound. Violations count from
    ``violations_since`` on. All text matching is exact and case-sensitive.
    """

    as_of: dt.date = dt.date(2025, 1, 1)
    lookback_days: int = 1460
    violations_since: dt.date = dt.date(2018, 1, 1)
    license_types: tuple[str, ...] = LICENSE_TYPES
    license_statuses: tuple[str, ...] = LICENSE_STATUSES
    retired_parcel: str = RETIRED_PARCEL
    service_names: tuple[str, ...] = SERVICE_NAMES
    indicator_codes: tuple[str, ...] = INDICATOR_CODES
    excluded_codes: tuple[str, ...] = EXCLUDED_CODES
    priorities: tuple[str, ...] = PRIORITIES
    type_status_order: tuple[tuple[str, str], ...] = field(default=REPORT_TYPE_STATUS_ORDER)

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", _as_date(self.as_of))
        object.__setattr__(self, "violations_since", _as_date(self.violations_since))
        labels = [column_label(p) for p in self.priorities]
        reserved = {c.lower() for c in REPORT_FIXED_NAMES}
        clash = [p for p in labels if p.lower() in reserved]
        if clash or len({p.lower() for p in labels}) != len(labels):
            raise ValueError(f"priority labels clash with report columns or each other: {labels}")

    @property
    def lookback_start(self) -> dt.datetime:
        """First instant inside the look-back window."""
        start = self.as_of - dt.timedelta(days=self.lookback_days)
        return dt.datetime(start.year, start.month, start.day)

    @property
    def as_of_midnight(self) -> dt.datetime:
        return dt.datetime(self.as_of.year, self.as_of.month, self.as_of.day)

    @property
    def since_midnight(self) -> dt.datetime:
        d = self.violations_since
        return dt.datetime(d.year, d.month, d.day)

    def with_as_of(self, as_of: dt.date | str) -> "ReportConfig":
        return replace(self, as_of=_as_date(as_of))

    def with_priorities(self, priorities) -> "ReportConfig":
        """The same run with another priority list, e.g. one discovered from the violations table."""
        return replace(self, priorities=tuple(priorities))


# Columns of the report apart from the per-priority ones; used to reject clashing labels.
REPORT_FIXED_NAMES = (
    "opa_account_num", "opa_owner", "business_name", "address", "geometry",
    *LICENSE_STATUSES, "Active_TF",
    *(column_label(f"{t}_{s}") for t, s in REPORT_TYPE_STATUS_ORDER),
    "number_complaints", "perc_311", "no_investigation", "number_complaints_investigated",
    "mean_time_to_investigation", "number_complaints_resolved", "no_resolution",
    "time_to_resolution", "overall_num_investigations", "total_violations",
)

DEFAULT = ReportConfig()
