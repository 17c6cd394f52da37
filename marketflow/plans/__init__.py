"""The commerce model: Silver cleaning, Gold star schema, measures,
analyses, quality checks and the refresh job, composed from operators."""
