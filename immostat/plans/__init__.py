"""Jobs composed from the operators: landing, analysis, publishing, reports,
trends, backfills and the daily run."""
