WITH versions AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (load_date))) AS content FROM snapshot_lines
), compared AS (
    SELECT
        * EXCLUDE (content),
        row_number() OVER own > 1 AND content IS DISTINCT FROM lag(content) OVER own AS is_update
    FROM versions
    WINDOW own AS (PARTITION BY lineitem_id ORDER BY load_date)
)
SELECT
    * EXCLUDE (load_date, is_update),
    min(load_date) OVER own AS first_load_date,
    load_date AS last_load_date,
    load_date < (SELECT max(load_date) FROM bronze_order_items) AS is_deleted,
    (count(*) FILTER (is_update) OVER own)::INT AS update_count
FROM compared
WINDOW own AS (PARTITION BY lineitem_id)
QUALIFY load_date = max(load_date) OVER own
