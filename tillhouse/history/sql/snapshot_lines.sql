-- The accepted lines of every stored snapshot.
SELECT * EXCLUDE (origin, _quality_reason_codes, _quality_status)
FROM validated_lines
WHERE origin = 'history' AND _quality_status = 'ACCEPTED'
