-- Each dated card price row with a variant, beside the earliest-loaded price of the day before.
WITH rows AS (
  SELECT cardid, variant, updatedsource, price, updated
  FROM price_history WHERE updatedsource IS NOT NULL AND variant IS NOT NULL),
first_of_day AS (
  SELECT cardid, variant, updatedsource, price FROM (
    SELECT *, row_number() OVER (PARTITION BY cardid, variant, updatedsource
                                 ORDER BY updated, price NULLS LAST) AS rn FROM rows)
  WHERE rn = 1)
SELECT r.cardid, r.variant, r.updatedsource, r.price, p.price AS previous_price,
       CAST(r.price - p.price AS DECIMAL(18,2)) AS change
FROM rows r
LEFT JOIN first_of_day p
  ON p.cardid = r.cardid AND p.variant = r.variant AND p.updatedsource = r.updatedsource - 1
