WITH records (table_name, cells) AS (
    SELECT 'extract_order_items', [*COLUMNS(*)] FROM extract_order_items
    UNION ALL SELECT 'extract_order_item_options', [*COLUMNS(*)] FROM extract_order_item_options
    UNION ALL SELECT 'extract_date_dim', [*COLUMNS(*)] FROM extract_date_dim
    UNION ALL
    SELECT unnest(['extract_order_items', 'extract_order_item_options', 'extract_date_dim']), NULL
), texts AS (
    SELECT
        table_name,
        array_to_string([coalesce(strlen(cell) || ':' || cell, '-') FOR cell IN cells], '') AS text
    FROM records
)
SELECT
    table_name,
    count(text) AS row_count,
    coalesce(sum(('0x' || sha256(text)[:15])::BIGINT), 0)::DECIMAL(38, 0) AS fingerprint
FROM texts
GROUP BY table_name
