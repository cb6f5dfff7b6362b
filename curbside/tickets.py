"""Names, codes and defaults of the city parking-ticket extracts.

The extracts are yearly files named ``summons_<extract>.parquet``; an extract
such as ``fy2016`` covers the fiscal year from 1 July 2015 to 30 June 2016.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import types as T

ALL_EXTRACTS = ("fy2015", "fy2016", "fy2017")
# The two extracts the merged ticket table is built from.
MERGED_EXTRACTS = ("fy2016", "fy2017")
TABLE_PREFIX = "summons_"
SOURCE_COLUMN = "source_extract"
TICKET_KEY = "summons_number"

# Flat fine, in dollars, used to turn ticket counts into revenue.
FLAT_FINE = 50

# Unknown-value codes and the word that replaces them.
SENTINELS = {
    "registration_state": {"99": "unknown"},
    "plate_type": {"999": "unknown"},
}

# Null defaults of the cleaning step, in the project's order.
CLEANING_DEFAULTS = {
    "summons_number": 0,
    "vehicle_make": "unknown",
    "plate_id": -1,
    "violation_precinct": "unknown",
    "issuer_precinct": "unknown",
    "issuing_agency": "unknown",
    "violation_code": -1,
    "violation_time": "00:00",
    "feet_from_curb": -1,
    "street_name": "unknown",
    "plate_type": "unknown",
    "violation_description": "unknown",
    "vehicle_body_type": "unknown",
    "registration_state": "unknown",
}

# The same defaults as used before computing revenue and training models,
# which leave the violation description alone.
MODEL_INPUT_DEFAULTS = {
    k: v for k, v in CLEANING_DEFAULTS.items() if k != "violation_description"
}

# Columns parsed as dates by the cleaning step.
DATE_COLUMNS = ("issue_date", "vehicle_expiration_date")

# Columns dropped by the cleaning step when more than this share is null.
SPARSE_THRESHOLD = 0.85

# Borough codes of the violation county column and the borough each names,
# matched after trimming and upper-casing.
BOROUGH_CODES = {
    "NY": "Manhattan",
    "MN": "Manhattan",
    "K": "Brooklyn",
    "BK": "Brooklyn",
    "KINGS": "Brooklyn",
    "Q": "Queens",
    "QN": "Queens",
    "QNS": "Queens",
    "BX": "Bronx",
    "R": "Staten Island",
    "ST": "Staten Island",
}

# Issuing agency that writes camera tickets.
CAMERA_AGENCY = "V"

# Plate types of commercial vehicles; matched exactly.
COMMERCIAL_PLATE_TYPES = ("COM", "OMT", "IRP", "TRC", "CMB")

# Vehicle makes counted as luxury; matched exactly.
LUXURY_MAKES = ("Mercedes-Benz", "BMW", "Audi", "Lexus", "Porsche")

# Columns every model input row must have.
CORE_COLUMNS = (
    "summons_number",
    "plate_id",
    "registration_state",
    "plate_type",
    "issue_date",
    "vehicle_expiration_date",
    "violation_time",
    "violation_code",
    "violation_description",
    "violation_precinct",
    "issuer_precinct",
    "issuing_agency",
    "street_name",
    "vehicle_make",
    "vehicle_body_type",
    "violation_post_code",
    "feet_from_curb",
)

_FISCAL = re.compile(r"fy(\d{4})$")


def extract_path(base_dir: str, extract: str) -> str:
    """Path of one yearly extract below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{TABLE_PREFIX}{extract}.parquet"


def fiscal_year(extract: str) -> tuple[dt.date, dt.date]:
    """First and last day of the fiscal year an extract covers."""
    match = _FISCAL.search(extract)
    if match is None:
        raise ValueError(f"not a fiscal-year extract name: {extract!r}")
    year = int(match.group(1))
    return dt.date(year - 1, 7, 1), dt.date(year, 6, 30)


def extract_rank(extract: str) -> int:
    """Order of extracts in time; a later extract has a larger rank."""
    return fiscal_year(extract)[0].year


# Declared schema of the three extracts merged on their shared columns, with
# differing types widened; streams read with it instead of inferring.
ALL_EXTRACTS_COLUMNS = (
    ("summons_number", "bigint"),
    ("plate_id", "string"),
    ("registration_state", "string"),
    ("plate_type", "string"),
    ("issue_date", "string"),
    ("violation_code", "bigint"),
    ("vehicle_body_type", "string"),
    ("vehicle_make", "string"),
    ("issuing_agency", "string"),
    ("street_code1", "bigint"),
    ("street_code2", "bigint"),
    ("street_code3", "bigint"),
    ("vehicle_expiration_date", "string"),
    ("violation_location", "int"),
    ("violation_precinct", "bigint"),
    ("issuer_precinct", "int"),
    ("issuer_code", "int"),
    ("issuer_command", "string"),
    ("issuer_squad", "string"),
    ("violation_time", "string"),
    ("time_first_observed", "string"),
    ("violation_county", "string"),
    ("violation_in_front_of_or_opposite", "string"),
    ("house_number", "string"),
    ("street_name", "string"),
    ("intersecting_street", "string"),
    ("date_first_observed", "string"),
    ("law_section", "int"),
    ("sub_division", "string"),
    ("days_parking_in_effect", "string"),
    ("from_hours_in_effect", "string"),
    ("to_hours_in_effect", "string"),
    ("vehicle_color", "string"),
    ("vehicle_year", "int"),
    ("meter_number", "string"),
    ("feet_from_curb", "int"),
    ("violation_post_code", "string"),
    ("violation_description", "string"),
)

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType()}


def all_extracts_schema(tagged: bool = False) -> T.StructType:
    """The declared merged schema; with ``tagged``, plus the extract name column."""
    fields = [T.StructField(name, _TYPES[kind], True) for name, kind in ALL_EXTRACTS_COLUMNS]
    if tagged:
        fields.append(T.StructField(SOURCE_COLUMN, T.StringType(), True))
    return T.StructType(fields)


# File names of the yearly extracts, and of the two merged ones, as they land
# for streaming: one file or folder per extract, or several with a suffix such as
# summons_fy2016_part-0001.parquet.
ALL_EXTRACTS_GLOB = "summons_fy[0-9][0-9][0-9][0-9]*.parquet"
MERGED_EXTRACTS_GLOB = "summons_{fy2016,fy2017}*.parquet"
EXTRACT_NAME_PATTERN = r"summons_(fy[0-9]{4})"
