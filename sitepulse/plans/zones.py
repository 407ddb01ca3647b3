"""Hour windows of the stored zones.

The raw zone holds hourly snapshots for May 2025; the responses zone holds
the fetch results of the three days after it. Jobs over a zone take these
bounds so that hours without any data still count.
"""

RAW_FIRST, RAW_LAST = "2025-05-01_00", "2025-05-31_23"
RESPONSES_FIRST, RESPONSES_LAST = "2025-06-01_00", "2025-06-03_23"
# Hours re-curated by the backfill job.
BACKFILL_FIRST, BACKFILL_LAST = "2025-05-10_00", "2025-05-12_23"
# Demand forecasts are scored from this hour on; earlier hours train.
FORECAST_FROM = "2025-05-25_00"
