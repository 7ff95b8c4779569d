-- Five rows per deployment and load date; content is null unless the body is a JSON object.
WITH known AS (
    SELECT
        *,
        ['bronze', 'silver_date_dim', 'silver_order_items', 'silver_order_item_options', 'gold']
            AS stages
    FROM control_documents
    WHERE list_contains(stages, stage)
    QUALIFY row_number() OVER (
        PARTITION BY deployment, load_date, stage ORDER BY modified_at DESC, object_key DESC
    ) = 1
)
SELECT
    deployment,
    load_date,
    stage,
    object_key,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END
        AS content
FROM (SELECT DISTINCT deployment, load_date, unnest(stages) AS stage FROM known)
LEFT JOIN known USING (deployment, load_date, stage)
