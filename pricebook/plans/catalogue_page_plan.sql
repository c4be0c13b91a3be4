-- One row per set and catalogue page of 250 cards; an unknown total asks for one page.
SELECT setid, CAST(unnest(generate_series(1, CAST(ceil(total / 250.0) AS BIGINT))) AS INTEGER) AS page
FROM card_sets WHERE total > 0
UNION ALL
SELECT setid, 1 FROM card_sets WHERE total IS NULL
