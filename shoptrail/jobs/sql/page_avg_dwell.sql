SELECT * FROM period_dwell
