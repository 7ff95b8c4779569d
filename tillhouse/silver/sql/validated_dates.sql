-- The date rules, applied to the typed calendar and to the one delivered as text.
WITH cleaned AS (
    SELECT 'source' AS origin, * REPLACE (
        trim(day_of_week, ' ') AS day_of_week, nullif(trim(holiday_name, ' '), '') AS holiday_name
    )
    FROM date_dim
    UNION ALL
    SELECT
        'extract',
        if(date_key SIMILAR TO '\d\d-\d\d-\d{4}', try_strptime(date_key, '%d-%m-%Y')::DATE, NULL),
        if(year SIMILAR TO '-?\d{1,9}', year::INT, NULL),
        if(month SIMILAR TO '-?\d{1,9}', month::INT, NULL),
        if(week SIMILAR TO '-?\d{1,9}', week::INT, NULL),
        day_of_week,
        if(lower(is_weekend) IN ('true', '1', 'false', '0'), is_weekend::BOOLEAN, NULL),
        if(lower(is_holiday) IN ('true', '1', 'false', '0'), is_holiday::BOOLEAN, NULL),
        nullif(holiday_name, '')
    FROM (SELECT trim(COLUMNS(*), ' ') FROM extract_date_dim)
)
SELECT
    *,
    list_filter([
        CASE WHEN date_key IS NULL THEN 'MISSING_OR_INVALID_DATE_KEY' END,
        CASE WHEN count(date_key) OVER (PARTITION BY origin, date_key) > 1
            THEN 'DUPLICATE_DATE_KEY' END,
        CASE WHEN year IS NULL THEN 'MISSING_OR_INVALID_YEAR'
            WHEN year <> year(date_key) THEN 'YEAR_MISMATCH' END,
        CASE WHEN month IS NULL THEN 'MISSING_OR_INVALID_MONTH'
            WHEN month <> month(date_key) THEN 'MONTH_MISMATCH' END,
        CASE WHEN week IS NULL THEN 'MISSING_OR_INVALID_WEEK'
            WHEN week <> weekofyear(date_key) THEN 'WEEK_MISMATCH' END,
        CASE WHEN day_of_week IS NULL OR day_of_week = '' THEN 'MISSING_DAY_OF_WEEK' END,
        CASE WHEN lower(day_of_week) <> lower(dayname(date_key)) THEN 'DAY_OF_WEEK_MISMATCH' END,
        CASE WHEN is_weekend IS NULL THEN 'MISSING_OR_INVALID_IS_WEEKEND'
            WHEN is_weekend <> (isodow(date_key) > 5) THEN 'WEEKEND_FLAG_MISMATCH' END,
        CASE WHEN is_holiday IS NULL THEN 'MISSING_OR_INVALID_IS_HOLIDAY'
            WHEN is_holiday AND holiday_name IS NULL THEN 'HOLIDAY_NAME_MISSING'
            WHEN NOT is_holiday AND holiday_name IS NOT NULL THEN 'HOLIDAY_NAME_WITH_FALSE_FLAG' END
    ], lambda code: code IS NOT NULL) AS _quality_reason_codes,
    if(len(_quality_reason_codes) = 0, 'ACCEPTED', 'QUARANTINED') AS _quality_status
FROM cleaned
