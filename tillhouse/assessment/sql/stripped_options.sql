SELECT nullif(regexp_replace(COLUMNS(*), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
FROM extract_order_item_options
