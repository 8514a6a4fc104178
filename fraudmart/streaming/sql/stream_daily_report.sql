SELECT * FROM {daily_load_and_report}
