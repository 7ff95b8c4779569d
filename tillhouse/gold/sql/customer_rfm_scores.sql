SELECT * EXCLUDE (lookback) FROM scores_by_lookback WHERE lookback = 365
