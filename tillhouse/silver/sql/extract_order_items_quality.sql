SELECT * EXCLUDE (origin, load_date) FROM validated_lines WHERE origin = 'extract'
