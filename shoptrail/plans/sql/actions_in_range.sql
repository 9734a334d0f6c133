SELECT * EXCLUDE (in_period) FROM typed_actions WHERE in_period
