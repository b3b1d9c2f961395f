"""Default parameters of the workload.

These are the values the original weather/load analysis used; every operator
takes them as keyword arguments so a deployment can override them.
"""

# Text of the TMP field's temperature part that marks a missing reading.
MISSING_TEMP = "+9999"
# TMP holds tenths of a degree Celsius.
TEMP_SCALE = 10.0

# A load region-hour outside (LOAD_LOW, LOAD_HIGH] is physically impossible.
LOAD_LOW = 0.0
LOAD_HIGH = 500000.0

# A day is hot when its maximum hourly mean reaches this many degrees C.
HOT_DAY_C = 32.22
# A heatwave is a run of at least this many consecutive hot days.
HEATWAVE_MIN_DAYS = 3

# Hourly temperature bands: below COLD_EDGE_C is cold, above HOT_EDGE_C is hot.
COLD_EDGE_C = 0.0
HOT_EDGE_C = 32.0
# Band labels, exactly as reported (the normal band uses an en dash).
BAND_COLD = "Cold (<0°C)"
BAND_NORMAL = "Normal (0–32°C)"
BAND_HOT = "Hot (>32°C)"

# Base temperature of heating and cooling degree days, degrees C.
DEGREE_DAY_BASE_C = 18.0

# Fitted load curves: number of grid points and the position of the label.
CURVE_POINTS = 200
LABEL_POSITION = 0.85

# Archive years wanted by the download planner.
ARCHIVE_YEARS = (2023, 2024)
# Yearly archive of station observation files, by year and station id.
ARCHIVE_URL_TEMPLATE = "https://www.ncei.noaa.gov/data/global-hourly/access/{year}/{station}.csv"

# Paged hourly sub-area load service and its paging defaults.
LOAD_SERVICE_URL = "https://api.eia.gov/v2/electricity/rto/region-sub-ba-data/data/"
LOAD_PAGE_SIZE = 5000
LOAD_START = "2023-01-01T00"
LOAD_END = "2024-12-31T23"

# The original daily join used one fixed two-region rule.
LEGACY_LABEL_A = "IAD"
LEGACY_REGION_A = "PJM"
LEGACY_LABEL_B = "BOS"
LEGACY_REGION_B = "ISNE"
