"""Feed layouts, domain lists and fixed thresholds shared by every job.

The raw feeds arrive with lower snake_case headers.  Cleaned tables keep the
same names, so a column means the same thing at every stage.
"""

from __future__ import annotations

# Raw table names, one Parquet table per feed or site source.
FOOTFALL_RAW = "footfall_raw"
DEMOGRAPHICS_RAW = "demographics_raw"
AFFINITY_RAW = "affinity_raw"
SITES_ACTIVE = "sites_active"
SITES_INACTIVE = "sites_inactive"
SCREEN_INVENTORY = "screen_inventory"
CAMPAIGN_COUNTS = "campaign_counts"

# Modality values in their cleaned (title case) spelling.
MOVEMENT_VALUES = ["All", "Pedestrians", "Cyclists", "Car_City", "Car_Highway", "Non_Pedestrians"]
VISITATION_VALUES = ["All", "Residents", "Workers", "Transient"]

# The 13 footfall metrics, in delivered order.
FOOTFALL_METRICS = [
    "number_of_users",
    "number_of_signals",
    "dwell_time",
    "reach",
    "extrapolated_number_of_users",
    "extrapolated_number_of_signals",
    "extrapolated_users_2",
    "extrapolated_signals_2",
    "number_of_eye_contacts",
    "number_of_eye_contacts_weighted",
    "extrapolated_number_of_eye_contacts",
    "extrapolated_number_of_eye_contacts_weighted",
    "extrapolated_number_of_eye_contacts_weighted_2",
]

# The three headline KPIs and the metric behind each.
TOTAL_POPULATION = "extrapolated_users_2"
PAS = "extrapolated_number_of_users"
OTS = "extrapolated_number_of_eye_contacts"
KPI_COLUMNS = {"total_population": TOTAL_POPULATION, "pas": PAS, "ots": OTS}

# Every column a footfall delivery must carry, bound by name.
FOOTFALL_DELIVERED = [
    "code", "display_name", "radius", "latitude", "longitude", "hour", "day", "month", "year",
    "movement_modality", "visitation_modality", *FOOTFALL_METRICS,
]
# The 21 columns the cleaning needs (display name and coordinates are not loaded).
FOOTFALL_NEEDED = [
    "code", "radius", "hour", "day", "month", "year",
    "movement_modality", "visitation_modality", *FOOTFALL_METRICS,
]

CLEAN_FOOTFALL_COLUMNS = [
    "code", "date", "hour", "radius", "movement_modality", "visitation_modality",
    "is_grand_total", *FOOTFALL_METRICS, "source_file", "line_no", "year_month",
]

# Brand affinity: the 16 delivered columns and the cleaned layout.
AFFINITY_DELIVERED = [
    "code", "display_name", "radius", "time_interval", "time_interval_description",
    "day_start", "day_end", "month", "year", "brand_affinity_profiling_time_interval",
    "movement_modality", "visitation_modality", "brand_affinity_category_name",
    "brand_affinity_index", "brand_affinity_dwell_time", "proportion_of_target_users",
]
CLEAN_AFFINITY_COLUMNS = [
    "code", "year_month", "hour", "radius", "movement_modality", "visitation_modality",
    "is_default", "brand_affinity_category_name", "brand_affinity_index",
    "brand_affinity_dwell_time", "proportion_of_target_users", "source_file", "line_no",
]

# Demographics: the eight fixed columns; every other delivered column is a percentage.
DEMOGRAPHICS_BASE = [
    "display_name", "movement_modality", "latitude", "longitude", "radius", "month", "hour", "year",
]

# The 34 age bands of the demographic feed, youngest first.
AGE_BANDS = [
    "0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "12", "13", "14", "15", "16", "17",
    "18", "19", "20_24", "25_29", "30_34", "35_39", "40_44", "45_49", "50_54", "55_59", "60_64",
    "65_69", "70_74", "75_79", "80_84", "ge_85",
]

# The seven reporting age brackets and the bands each one sums, in display order.
AGE_BRACKETS = [
    ("Under 18", ["0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "12", "13", "14",
                  "15", "16", "17"]),
    ("18-24", ["18", "19", "20_24"]),
    ("25-34", ["25_29", "30_34"]),
    ("35-44", ["35_39", "40_44"]),
    ("45-54", ["45_49", "50_54"]),
    ("55-64", ["55_59", "60_64"]),
    ("65+", ["65_69", "70_74", "75_79", "80_84", "ge_85"]),
]
GENDERS = ["M", "F"]


def age_column(band: str, gender: str) -> str:
    """Name of the reach column for one age band and gender (M, F or T)."""
    return f"t1_1age{band}{gender.lower()}_reach"


AGE_GENDER_COLUMNS = [age_column(b, g) for b in AGE_BANDS for g in GENDERS]
MALE_AGE_COLUMNS = [age_column(b, "M") for b in AGE_BANDS]
# Derivable totals dropped by the cleaning: per-band totals and the gender totals.
AGE_TOTAL_COLUMNS = [age_column(b, "T") for b in AGE_BANDS] + [
    "t1_1agetm_reach", "t1_1agetf_reach", "t1_1agett_reach",
]

# Class families: column prefix and breakdown name.
CLASS_FAMILIES = [("t9_2_", "Social Grade"), ("t13_1_", "Occupation"), ("t14_1_", "Industry")]

# Codes of the class columns by family, in delivered order.
CLASS_CODES = {
    "t9_2_": ["pa", "pb", "pc", "pd", "pe", "pf", "pg", "ph", "pi", "pj", "pz"],
    "t13_1_": ["mdsot", "pot", "aptot", "asot", "stot", "closot", "scsot", "ppmot", "eot", "nst"],
    "t14_1_": ["afft", "bct", "mit", "ctt", "tct", "pat", "pst", "otht"],
}
# Each class is labelled by its breakdown and code; pass other names to the reshape where a report has them.
CLASS_SEGMENT_LABELS = {f"{prefix}{code}_reach": f"{name} {code.upper()}"
                        for prefix, name in CLASS_FAMILIES for code in CLASS_CODES[prefix]}
CLASS_COLUMNS = list(CLASS_SEGMENT_LABELS)

# Short display names for travel modes; others pass through.
TRAVEL_MODE_SHORT = {"Car_City": "Car (city)", "Car_Highway": "Car (highway)"}
# A brand category's short name is its text up to the first of these.
BRAND_CATEGORY_BREAK = ",(/"

# Site list flag spellings, after trim and lower case.
FLAG_TRUE = ["true", "1", "1.0", "yes", "y", "active"]
FLAG_FALSE = ["false", "0", "0.0", "no", "n", "inactive"]
SITE_FLAGS = ["prooh", "on_trade", "alcohol_app", "partner_approved"]

SITE_LIST_COLUMNS = [
    "site_id", "new_site_id", "display_name", "address", "county", "postcode", "network",
    "display_facing", "restaurant", *SITE_FLAGS,
]
# Inventory columns carried into the site table (suffixed _vendor); the rest stay behind.
INVENTORY_CARRIED = [
    ("player_id", "long"), ("city", "string"), ("postal_code", "string"),
    ("display_type", "string"), ("orientation", "string"), ("screen_size", "string"),
    ("resolution", "string"), ("asset_name", "string"), ("asset_setting", "string"),
    ("venue_name", "string"), ("owner", "string"), ("latitude", "double"),
    ("longitude", "double"), ("azimuth", "double"), ("slot_w", "long"), ("slot_h", "long"),
    ("viewing_angle_from", "long"), ("viewing_angle_to", "long"), ("viewing_radius", "long"),
]

# Thresholds of the cleaning and audits.
ZERO_PROFILE_THRESHOLD = 0.01     # male age reach summing under this is a placeholder profile
ZERO_AFFINITY_THRESHOLD = 0.001   # an affinity index under this is a placeholder row
SPREADSHEET_ROW_LIMIT = 1_048_575  # data rows a spreadsheet export can hold
HOUR_WHOLE_DAY = 25                # the deduplicated whole-day row of the footfall cube

# OTS / PaS ratio band cuts: bottom quarter, median and top quarter.
RATIO_BAND_CUTS = (0.23, 0.40, 0.56)
# Hourly / daily ratio within this range counts as additive.
ADDITIVE_BAND = (0.995, 1.005)

# English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]
