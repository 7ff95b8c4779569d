SELECT * EXCLUDE (origin) FROM validated_dates WHERE origin = 'extract'
