WITH lines AS (
    SELECT if(item_quantity SIMILAR TO '-?\d{1,9}', item_quantity::INT, NULL) AS quantity
    FROM stripped_lines
), choices AS (
    SELECT
        if(option_price SIMILAR TO '-?\d{1,10}(\.\d\d?)?', option_price::DECIMAL(18, 2), NULL)
            AS price,
        if(option_quantity SIMILAR TO '-?\d{1,9}', option_quantity::INT, NULL) AS quantity
    FROM stripped_options
)
SELECT
    (SELECT count(*) FROM lines) AS order_item_rows,
    (SELECT count(*) FROM lines WHERE quantity > 1) AS rows_with_quantity_above_one,
    (SELECT count(*) FROM lines WHERE quantity <= 0) AS rows_with_non_positive_quantity,
    count(*) AS qualified_groups,
    count(*) FILTER (within_10_percent) AS consistent_groups,
    (100 * consistent_groups / nullif(qualified_groups, 0))::DECIMAL(28, 9)::DECIMAL(20, 2)
        AS support_percent,
    (SELECT count(*) FROM choices WHERE price < 0) AS negative_option_price_rows,
    (SELECT count(DISTINCT quantity) FROM choices) AS distinct_option_quantities,
    (SELECT min(quantity) FROM choices) AS minimum_option_quantity,
    (SELECT max(quantity) FROM choices) AS maximum_option_quantity
FROM price_quantity_comparison
WHERE quantity_one_rows >= 20 AND row_count >= 5 AND quantity_one_median_price > 0
