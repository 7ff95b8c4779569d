SELECT
    line.* EXCLUDE (origin, load_date, _quality_reason_codes, _quality_status),
    creation_time_utc::DATE AS _order_date,
    line._quality_reason_codes,
    list_filter([
        CASE WHEN user_id IS NULL THEN 'MISSING_USER_ID' END,
        CASE WHEN printed_card_number IS NULL THEN 'MISSING_PRINTED_CARD_NUMBER' END,
        CASE WHEN date_key IS NULL THEN 'DATE_OUTSIDE_SUPPLIED_DIMENSION' END,
        CASE WHEN app_name ILIKE '%development%' THEN 'DEVELOPMENT_APP' END
    ], lambda code: code IS NOT NULL) AS _quality_flag_codes,
    line._quality_status,
    date_key IS NOT NULL AS _date_dimension_match
FROM validated_lines AS line
LEFT JOIN accepted_dates ON date_key = creation_time_utc::DATE
WHERE origin = 'source'
