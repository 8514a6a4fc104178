"""End-to-end jobs: daily load, reporting, report export and landing file ingestion."""
