SELECT * FROM period_conversion
