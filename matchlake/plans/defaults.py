"""Default job parameters. Each can be overridden by an argument of the jobs that use it."""

# The team covered by single-team reports.
TRACKED_TEAM_ID = 2163

# The as-of time for recent form: 28 June 2024, 00:00 UTC.
REPORT_TIME = 1_719_532_800

# Models are trained on games before this time: 1 April 2024, 00:00 UTC.
TRAINING_CUTOFF = 1_711_929_600

# The cutoff time for landed payloads: 1 January 2025, 00:00 UTC.
LANDING_END = 1_735_689_600
