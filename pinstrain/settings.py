"""Default parameters of the service-load analysis.

Every operator takes these as keyword defaults, so a caller can score any
keyed, dated activity table with other weights, bands or aliases.
"""

from __future__ import annotations

from dataclasses import dataclass

# Feed name -> source table and the weight of each age-group count column in
# the per-row score (weights as published by the original analysis).
FEED_TABLES: dict[str, str] = {
    "enrolment": "enrolment_feed",
    "biometric": "biometric_feed",
    "demographic": "demographic_feed",
}

FEED_COUNT_WEIGHTS: dict[str, dict[str, float]] = {
    "enrolment": {"age_0_5": 1.5, "age_5_17": 1.2, "age_18_greater": 1.0},
    "biometric": {"bio_age_5_17": 1.5, "bio_age_17_": 1.2},
    "demographic": {"demo_age_5_17": 1.5, "demo_age_17_": 1.2},
}

# All count columns of the three feeds, in a fixed output order.
COUNT_COLUMNS: list[str] = [c for spec in FEED_COUNT_WEIGHTS.values() for c in spec]

# Columns every feed carries besides its counts.
FEED_BASE_COLUMNS: list[str] = [
    "source_file", "row_no", "received_at", "date", "state", "district", "pincode",
]

# Folder names of raw CSV deliveries -> feed name used by scoring.
RAW_FEED_KINDS: dict[str, str] = {
    "enrolment": "enrolment",
    "biometric": "biometric",
    "demographics": "demographic",
}
RAW_DIRECTORY_KIND = "directory"

# How the three monthly feed scores blend into one load: weight of each
# feed's summed score, then damping by 3 + Nt / 3 where Nt is the row count.
LOAD_FEED_WEIGHTS: dict[str, float] = {"enrolment": 1.0, "demographic": 1.2, "biometric": 1.5}
DAMPING_BASE = 3.0
DAMPING_PER_ROW = 1.0 / 3.0

# Recency weight of each month name, January to December; short names carry
# the same weights and any other label weighs 1.
MONTH_WEIGHTS: dict[str, float] = {
    "January": 0.04, "February": 0.06, "March": 0.08, "April": 0.10,
    "May": 0.13, "June": 0.18, "July": 0.24, "August": 0.32,
    "September": 0.42, "October": 0.56, "November": 0.75, "December": 1.00,
}
SHORT_MONTH_WEIGHTS: dict[str, float] = {name[:3]: w for name, w in MONTH_WEIGHTS.items()}
UNKNOWN_MONTH_WEIGHT = 1.0

# Whole-value aliases applied after trimming and title case. None means the
# value is junk and becomes null (the row itself stays).
STATE_ALIASES: dict[str, str | None] = {
    "100000": None,
    "Select": None,
    "Westbengal": "West Bengal",
    "West Bangal": "West Bengal",
    "Orissa": "Odisha",
    "Pondicherry": "Puducherry",
    "Dadra & Nagar Haveli": "Dadra and Nagar Haveli and Daman and Diu",
    "Daman & Diu": "Dadra and Nagar Haveli and Daman and Diu",
    "Jammu & Kashmir": "Jammu and Kashmir",
    "Andaman & Nicobar Islands": "Andaman and Nicobar Islands",
}
DISTRICT_ALIASES: dict[str, str | None] = {
    "Namakkal *": "Namakkal",
    "Tuticorin": "Thoothukkudi",
    "Kancheepuram": "Kanchipuram",
    "Viluppuram": "Villupuram",
    "Thiruvallur": "Tiruvallur",
    "The Nilgiris": "Nilgiris",
}

# Texts that CSV exports use for a missing value; compared after trimming,
# in any case.
MISSING_TOKENS: list[str] = ["", "na", "n/a", "null", "nan", "none", "<na>"]

# Day-first date layouts accepted in feeds: (shape check, parse pattern).
DATE_LAYOUTS: list[tuple[str, str]] = [
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
]


@dataclass(frozen=True)
class Band:
    """One strain band: z-scores at or above `lower` (and below the next band)."""

    lower: float
    severity: str
    label: str
    radius: float
    opacity: float
    color: str


# Bands from the most to the least strained; the last one catches the rest,
# negatives, nulls and NaN included.
BANDS: list[Band] = [
    Band(3.0, "Extreme", "Underserved", 4.0, 0.8, "#ff0033"),
    Band(2.0, "Critical", "Moderately Served", 3.0, 0.7, "#ff6600"),
    Band(1.0, "High", "Adequately Served", 2.0, 0.6, "#ffff00"),
    Band(float("-inf"), "Moderate", "Well Served", 1.0, 0.4, "#00ffff"),
]
HIGH_IMPACT_SEVERITIES: list[str] = ["Extreme", "Critical"]

# Required columns of the post-office directory, after lower-casing headers.
DIRECTORY_COLUMNS: list[str] = ["pincode", "district", "statename", "latitude", "longitude"]

# Report sizes and tie-break precision.
TOP_PINCODES = 200
TOP_STATES = 10
TOP_DISTRICTS = 15
TIE_DECIMALS = 9

# A standard deviation this small relative to the mean counts as zero.
ZERO_SD_RELATIVE = 1e-12

# Map layers: heat-grid cell size in degrees and the boundary used by the map.
HEAT_CELL_DEGREES = 0.5
MAP_BOUNDARY_ID = 1
