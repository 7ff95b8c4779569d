SELECT * EXCLUDE (origin) FROM validated_options WHERE origin = 'extract'
