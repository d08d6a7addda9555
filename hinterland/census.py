"""Names used by the census inputs and the catchment features.

These are the column and topic names of the 2021 small-area census tables
as they are loaded (header characters outside ``[A-Za-z0-9_]`` already
replaced by underscores) and the names of the twelve catchment features.
"""

from __future__ import annotations

# The five long census topics that are pivoted to one column per category.
# TS001 residence type, TS044 accommodation type, TS062 socio-economic
# classification, TS063 occupation, TS066 economic activity status.
TOPICS: tuple[str, ...] = ("TS001", "TS044", "TS062", "TS063", "TS066")

# The eighteen five-year age bands of the wide age table, youngest first.
AGE_BANDS: tuple[str, ...] = (
    "Age__Aged_4_years_and_under",
    "Age__Aged_5_to_9_years",
    "Age__Aged_10_to_14_years",
    "Age__Aged_15_to_19_years",
    "Age__Aged_20_to_24_years",
    "Age__Aged_25_to_29_years",
    "Age__Aged_30_to_34_years",
    "Age__Aged_35_to_39_years",
    "Age__Aged_40_to_44_years",
    "Age__Aged_45_to_49_years",
    "Age__Aged_50_to_54_years",
    "Age__Aged_55_to_59_years",
    "Age__Aged_60_to_64_years",
    "Age__Aged_65_to_69_years",
    "Age__Aged_70_to_74_years",
    "Age__Aged_75_to_79_years",
    "Age__Aged_80_to_84_years",
    "Age__Aged_85_years_and_over",
)
AGE_TOTAL = "Age__Total"

# Columns of the wide age table that are metadata, not counts.
AGE_METADATA: tuple[str, ...] = ("date", "geography", "geography_code")

# The twelve catchment features, in table order, after the key ``Store``.
FEATURES: tuple[str, ...] = (
    "k10_OAs",
    "K10Totalpop",
    "K10PercComm",
    "K10NumPerHect",
    "K10Perc0_4",
    "K10Percc5_14",
    "K10Percc25_44",
    "K10Percc45_64",
    "K10Percc65_84",
    "K10PercOver85",
    "K10L1to6Occ",
    "K101to6prop",
)

# Features that are counts (bigint); the rest are ratios (double).
COUNT_FEATURES: frozenset[str] = frozenset({"k10_OAs", "K10Totalpop", "K10L1to6Occ"})

# Area key of the conflated table and the attached geography columns.
AREA_KEY = "Output_Areas"
LAND_HECTARES = "LandAreaHect"
AUTHORITY = "LA22"
CENTROID = "centroid"

# Radius of a catchment, in metres.
CATCHMENT_RADIUS_M = 10_000.0

# Census day: postcodes live on this day feed the lookup.
CENSUS_DAY = "2021-03-21 00:00:00"


def topic_column(topic: str, code: int) -> str:
    """Pivot column name of a topic and category code, such as ``TS066Code_minus_8``."""
    text = str(int(code))
    if text.startswith("-"):
        text = "minus_" + text[1:]
    return f"{topic}Code_{text}"


def band_columns(low: int, high: int) -> list[str]:
    """Age-band columns from the band starting at ``low`` to the one ending at ``high``."""
    out = []
    for name in AGE_BANDS:
        parts = name.split("_")
        numbers = [int(p) for p in parts if p.isdigit()]
        start = 0 if "under" in name else numbers[0]
        end = 200 if "over" in name else numbers[-1]
        if start >= low and end <= high:
            out.append(name)
    return out
