"""Domain constants and default values."""

# Fallback values for model features missing from a reading or table.
SPEED = 300.0
RPM = 13000
TEMPERATURE = 25.0
RAIN_INTENSITY = 0.0

# A reading triggers an alert when its anomaly score is strictly below this threshold.
ALERT_THRESHOLD = -0.05

# Default map position for tables without coordinates.
LAT = 19.076
LON = 72.877

# Default driver selection for the dashboard.
DRIVERS = ("QUV", "XEL", "OZK")

SEED = 42
