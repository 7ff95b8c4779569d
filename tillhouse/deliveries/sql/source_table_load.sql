WITH cells AS (
    SELECT
        file_name,
        record_no,
        source_table,
        bare['date_key'] AS day,
        column_name AS name,
        data_type AS kind,
        cell[column_name] AS value
    FROM delivered_records
    JOIN load_file_preparation USING (file_name, source_table)
    JOIN information_schema.columns ON table_name = source_table
    WHERE status = 'READY'
), records AS (
    SELECT
        file_name,
        record_no,
        source_table,
        day,
        CASE
            WHEN bool_or(value IS NULL AND (source_table = 'order_item_options' OR name NOT IN (
                'user_id', 'printed_card_number', 'lineitem_id', 'item_category', 'item_name',
                'holiday_name'
            ))) THEN 'MISSING_VALUE'
            WHEN bool_or(kind = 'INTEGER' AND value NOT SIMILAR TO ' *-?[0-9]{1,9} *'
                OR kind LIKE 'DECIMAL%' AND value NOT SIMILAR TO ' *-?[0-9]{1,10}(\.[0-9]{1,2})? *'
            ) THEN 'BAD_NUMBER'
            WHEN bool_or(CASE
                WHEN name = 'year' THEN try_cast(value AS SMALLINT) IS NULL
                WHEN name IN ('month', 'week') THEN try_cast(value AS INT) NOT BETWEEN 0 AND 255
                WHEN kind = 'VARCHAR' THEN
                    length(regexp_replace(value, '[^\x{0}-\x{FFFF}]', '..', 'g')) > CASE
                        WHEN ends_with(name, '_id') THEN 50
                        WHEN name = 'printed_card_number' THEN 20
                        WHEN name = 'currency' THEN 3
                        WHEN name = 'day_of_week' THEN 10
                        WHEN name IN ('app_name', 'option_group_name', 'holiday_name') THEN 100
                        ELSE 150
                    END
            END) THEN 'DOES_NOT_FIT'
        END AS fault,
        max(try_cast(value AS DECIMAL(12, 2))) FILTER (kind LIKE 'DECIMAL%') AS price
    FROM cells
    GROUP BY file_name, record_no, source_table, day
), outcomes AS (
    SELECT
        source_table,
        price,
        coalesce(fault, if(
            source_table = 'date_dim' AND row_number() OVER (
                PARTITION BY source_table, day, fault ORDER BY file_name, record_no
            ) > 1,
            'DUPLICATE_KEY',
            'LOADED'
        )) AS outcome
    FROM records
)
SELECT
    source_table,
    outcome,
    count(*) AS record_count,
    (sum(price) FILTER (outcome = 'LOADED'))::DECIMAL(20, 2) AS price_total
FROM outcomes
GROUP BY source_table, outcome
