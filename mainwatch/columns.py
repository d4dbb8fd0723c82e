"""Column names shared across pipeline stages."""

PIPE_YEAR_KEY = ("pipe_id", "analysis_year")
PIPE_ATTRIBUTES = (
    "source_dataset",
    "diameter_mm",
    "installation_year",
    "lining_material",
    "material",
)
LEAK_HISTORY_FEATURES = (
    "leaked_that_year",
    "leak_count_that_year",
    "years_since_last_leak",
    "most_recent_leak_year",
    "nearest_leak_distance_m",
    "average_leak_distance_m",
)

# FEATURES follows the model table's column order; the categorical and numeric subsets follow model input order.
FEATURES = (*PIPE_ATTRIBUTES, "lon", "lat", "pipe_age", *LEAK_HISTORY_FEATURES)
CATEGORICAL_FEATURES = ("source_dataset", "lining_material", "material")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)
UNKNOWN_CATEGORY = "Unknown"

LABEL = "leaks_next_year"
PROBABILITY = "leak_probability_next_year"
PREDICTION = "predicted_leak_next_year"
RISK_RANK = "risk_rank"

MODEL_TABLE_COLUMNS = (*PIPE_YEAR_KEY, *FEATURES, LABEL)
RISK_LIST_COLUMNS = (*PIPE_YEAR_KEY, *FEATURES, PROBABILITY, PREDICTION, RISK_RANK)
