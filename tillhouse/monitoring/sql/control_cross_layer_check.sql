WITH per_table AS (
    SELECT
        deployment,
        load_date,
        silver.stage[8:] AS name,
        try_cast(list_filter(
            json_extract(bronze.content, '$.tables[*]'),
            lambda entry: (entry ->> 'source_table') = 'dbo.' || silver.stage[8:]
        )[1] ->> 'row_count' AS BIGINT) AS copied,
        try_cast(silver.content ->> 'input_count' AS BIGINT) AS total,
        try_cast(silver.content ->> 'accepted_count' AS BIGINT) AS accepted,
        try_cast(silver.content ->> 'quarantined_count' AS BIGINT) AS quarantined,
        try_cast(gold.content -> 'silver_input_counts' ->> name AS BIGINT) AS taken,
        try_cast(gold.content ->> '$.output_counts.fact_order_line' AS BIGINT) AS lines,
        CASE WHEN json_type(gold.content, 'reconciliation') = 'OBJECT' THEN
            NOT list_contains(json_extract(gold.content, '$.reconciliation.*'), 'false'::JSON)
        END AS reconciled
    FROM latest_control_documents AS silver
    JOIN latest_control_documents AS bronze USING (deployment, load_date)
    JOIN latest_control_documents AS gold USING (deployment, load_date)
    WHERE silver.stage LIKE 'silver%' AND bronze.stage = 'bronze' AND gold.stage = 'gold'
)
SELECT
    deployment,
    load_date,
    if(count(copied - total) = 3, bool_and(copied = total), NULL) AS bronze_matches_silver,
    if(count(total - accepted - quarantined) = 3, bool_and(total = accepted + quarantined), NULL)
        AS silver_balances,
    if(
        count(accepted - taken - lines) = 3,
        bool_and(accepted = taken AND (name <> 'order_items' OR accepted = lines)),
        NULL
    ) AS silver_matches_gold,
    bool_and(reconciled) AS gold_reconciled,
    (bronze_matches_silver AND silver_balances AND silver_matches_gold AND gold_reconciled) IS TRUE
        AS passed
FROM per_table
GROUP BY deployment, load_date
