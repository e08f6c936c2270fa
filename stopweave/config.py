"""Names and constants shared by every job.

The stop-event feed publishes ten known fields. Validation rules run in a
fixed order, and that order decides which rule a rejected batch reports first.
"""

# The ten known record fields, in validation-rule order.
RULE_ORDER = (
    "vehicle_number",
    "route_number",
    "trip_number",
    "direction",
    "service_key",
    "trip_id",
    "ons",
    "offs",
    "train",
    "maximum_speed",
)

KNOWN_FIELDS = RULE_ORDER

# Fields parsed with the lenient number rule.
NUMERIC_FIELDS = (
    "vehicle_number",
    "route_number",
    "trip_number",
    "trip_id",
    "ons",
    "offs",
    "train",
    "maximum_speed",
)

# Numeric fields that are identifiers: they must also be whole BIGINT values.
KEY_FIELDS = ("trip_id", "route_number", "vehicle_number")

# Header names a stop-event table is expected to carry (trip_id comes from the heading).
EXPECTED_HEADERS = (
    "vehicle_number",
    "route_number",
    "trip_number",
    "direction",
    "service_key",
    "ons",
    "offs",
    "train",
    "maximum_speed",
)

# Direction codes and their labels.
DIRECTION_LABELS = {0: "Out", 1: "Back"}

# Service-key codes and their labels; every other code becomes the default.
SERVICE_KEY_LABELS = {"S": "Saturday", "U": "Sunday", "W": "Weekday"}
SERVICE_KEY_DEFAULT = "Weekday"

# The transit agency's local zone: service dates are calendar dates here.
SERVICE_TIME_ZONE = "America/Los_Angeles"

# Length of one receive window of the stream loader.
MICRO_BATCH_SECONDS = 20

# Columns of the loaded trip table, in load order.
TRIP_COLUMNS = ("trip_id", "route_id", "vehicle_id", "service_key", "direction")
