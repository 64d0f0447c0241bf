"""Multi-table jobs: declarative summaries, the daily pipeline, source checks and smoke tests."""
