WITH numbers AS (
    SELECT
        item_name,
        regexp_replace(COLUMNS('price|quantity'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM extract_order_items
), typed AS (
    SELECT
        item_name,
        if(item_quantity SIMILAR TO '-?\d{1,9}', item_quantity::INT, NULL) AS item_quantity,
        if(item_price SIMILAR TO '-?\d{1,10}(\.\d\d?)?', item_price::DECIMAL(18, 2), NULL) AS price
    FROM numbers
), prices AS (
    SELECT
        item_name,
        item_quantity,
        count(*) AS row_count,
        median(price::DECIMAL(19, 3)) AS median_item_price,
        min(price) AS minimum_item_price,
        max(price) AS maximum_item_price
    FROM typed
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT
    several.*,
    single.row_count AS quantity_one_rows,
    single.median_item_price AS quantity_one_median_price,
    several.median_item_price::DOUBLE / several.item_quantity AS implied_unit_amount,
    implied_unit_amount / nullif(quantity_one_median_price, 0)::DOUBLE AS unit_ratio,
    (round(unit_ratio, 12) BETWEEN 0.9 AND 1.1) IS TRUE AS within_10_percent
FROM prices AS several
JOIN prices AS single USING (item_name)
WHERE several.item_quantity > 1 AND single.item_quantity = 1
