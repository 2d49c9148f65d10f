WITH {staged_subscribers}, {usage_features}, {retention_inputs}
SELECT * FROM scores
