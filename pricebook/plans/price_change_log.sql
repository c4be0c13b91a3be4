-- The change tables of every log date, each looked up among the prices that were loaded by then.
WITH history AS (
  SELECT 'card' AS kind, cardid AS item, variant, variant AS part, price, updatedsource AS day, updated FROM price_history
  UNION ALL
  SELECT 'sealed', sealedid, NULL, '', price, updatedsource, updated FROM sealed_history),
items AS (
  SELECT 'card' AS kind, cardid AS item FROM cards WHERE setid IN (SELECT setid FROM card_sets)
  UNION ALL
  SELECT 'sealed', sealedid FROM sealed_products WHERE setid IN (SELECT setid FROM card_sets)),
dates AS (SELECT DISTINCT CAST(updated AT TIME ZONE 'UTC' AS DATE) AS log_date FROM history),
nights AS (
  SELECT log_date, kind, max(day) AS latest
  FROM dates JOIN history ON CAST(updated AT TIME ZONE 'UTC' AS DATE) <= log_date GROUP BY ALL HAVING max(day) IS NOT NULL),
daily AS (
  SELECT kind, item, variant, part, day, price, CAST(updated AT TIME ZONE 'UTC' AS DATE) AS known
  FROM history WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kind, item, part, day ORDER BY updated, price NULLS LAST) = 1),
cur AS (
  SELECT n.log_date, n.latest, d.kind, d.item, d.variant, d.part, d.price
  FROM nights n JOIN daily d ON d.kind = n.kind AND d.day = n.latest AND d.known <= n.log_date
  JOIN items i ON i.kind = d.kind AND i.item = d.item),
horizons AS (SELECT * FROM (VALUES ('1w', 7, 0), ('1m', 0, 1), ('3m', 0, 3), ('6m', 0, 6), ('1y', 0, 12)) AS t(label, days, months)),
targets AS (
  SELECT c.log_date, c.kind, c.item, c.part, label, CAST(CAST(c.latest - to_months(months) AS DATE) - days AS DATE) AS target
  FROM cur c CROSS JOIN horizons),
band AS (
  SELECT t.log_date, t.kind, t.item, t.part, t.label, arg_max_null(d.price, d.day) AS p
  FROM targets t JOIN daily d ON d.kind = t.kind AND d.item = t.item AND d.part = t.part
    AND d.day > t.target - 7 AND d.day <= t.target AND d.known <= t.log_date
  GROUP BY ALL),
wide AS (
  SELECT log_date, kind, item, part,
       max(b.p) FILTER (label = '1w') AS previous_price_1w,
       max(b.p) FILTER (label = '1m') AS previous_price_1m,
       max(b.p) FILTER (label = '3m') AS previous_price_3m,
       max(b.p) FILTER (label = '6m') AS previous_price_6m,
       max(b.p) FILTER (label = '1y') AS previous_price_1y
  FROM band b GROUP BY ALL)
SELECT c.log_date, c.kind, c.item, c.variant, c.price AS current_price, p.price AS previous_price,
       CASE WHEN p.price <> 0 THEN (c.price - p.price)::DOUBLE / p.price::DOUBLE * 100 END AS percentage_change,
       c.latest AS latest_update_date, CAST(c.latest - 3 AS DATE) AS previous_update_date,
       previous_price_1w, CAST(c.price - previous_price_1w AS DECIMAL(18,2)) AS price_change_1w,
       CASE WHEN previous_price_1w <> 0 THEN (c.price - previous_price_1w)::DOUBLE / previous_price_1w::DOUBLE * 100 END AS percentage_change_1w,
       previous_price_1m, CAST(c.price - previous_price_1m AS DECIMAL(18,2)) AS price_change_1m,
       CASE WHEN previous_price_1m <> 0 THEN (c.price - previous_price_1m)::DOUBLE / previous_price_1m::DOUBLE * 100 END AS percentage_change_1m,
       previous_price_3m, CAST(c.price - previous_price_3m AS DECIMAL(18,2)) AS price_change_3m,
       CASE WHEN previous_price_3m <> 0 THEN (c.price - previous_price_3m)::DOUBLE / previous_price_3m::DOUBLE * 100 END AS percentage_change_3m,
       previous_price_6m, CAST(c.price - previous_price_6m AS DECIMAL(18,2)) AS price_change_6m,
       CASE WHEN previous_price_6m <> 0 THEN (c.price - previous_price_6m)::DOUBLE / previous_price_6m::DOUBLE * 100 END AS percentage_change_6m,
       previous_price_1y, CAST(c.price - previous_price_1y AS DECIMAL(18,2)) AS price_change_1y,
       CASE WHEN previous_price_1y <> 0 THEN (c.price - previous_price_1y)::DOUBLE / previous_price_1y::DOUBLE * 100 END AS percentage_change_1y
FROM cur c
LEFT JOIN daily p ON p.kind = c.kind AND p.item = c.item AND p.part = c.part AND p.day = c.latest - 1 AND p.known <= c.log_date
LEFT JOIN wide w ON w.log_date = c.log_date AND w.kind = c.kind AND w.item = c.item AND w.part = c.part
