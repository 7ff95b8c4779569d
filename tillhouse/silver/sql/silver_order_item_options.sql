SELECT
    * EXCLUDE (origin, _quality_reason_codes, _quality_status),
    count(*) OVER copies AS _source_repeat_group_size,
    (row_number() OVER copies)::INT AS _source_repeat_occurrence_number,
    _quality_reason_codes,
    if(_source_repeat_occurrence_number > 1, ['REPEATED_SOURCE_OCCURRENCE'], [])
        AS _quality_flag_codes,
    _quality_status
FROM validated_options
WHERE origin = 'source'
WINDOW copies AS (
    PARTITION BY
        order_id, lineitem_id, option_group_name, option_name, option_price, option_quantity
)
