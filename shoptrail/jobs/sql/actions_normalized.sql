SELECT * EXCLUDE (in_period) FROM typed_actions
