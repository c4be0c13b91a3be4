-- Monthly sales of graded cards next to the median ungraded price of the month.
WITH validated AS (
SELECT cardid, variant, price, updatedsource, updated,
       CASE WHEN updatedsource IS NULL THEN 'null_date'
            WHEN variant IS NULL THEN 'null_variant'
            WHEN row_number() OVER (PARTITION BY cardid, variant, updatedsource
                                    ORDER BY updated, price NULLS LAST) > 1 THEN 'repeat'
       END AS reason
FROM price_history),
labels AS (SELECT * FROM (VALUES ('normal', 'Normal'), ('holofoil', 'Holofoil'), ('reverseHolofoil', 'Reverse Holofoil'),
  ('1stEdition', '1st Edition'), ('unlimited', 'Unlimited'), ('1stEditionHolofoil', '1st Edition Holofoil'),
  ('unlimitedHolofoil', 'Unlimited Holofoil')) AS t(code, label)),
raw AS (
  SELECT cardid, coalesce(label, variant) AS label, date_trunc('month', updatedsource) AS month, median(price::DOUBLE) AS raw_median
  FROM validated LEFT JOIN labels ON code = variant WHERE reason IS NULL AND price IS NOT NULL GROUP BY ALL),
sold AS (
  SELECT DISTINCT cardid, variant, upper(replace(grade, ' ', '')) AS grade, price, sold_date
  FROM graded_sales WHERE price IS NOT NULL AND variant IS NOT NULL AND grade IS NOT NULL),
guide AS (
  SELECT cardid, variant, grade, CAST(date_trunc('month', timezone('UTC', sold_date)) AS DATE) AS month, count(*) AS sales,
         min(price) AS low, max(price) AS high, median(price::DOUBLE) AS median
  FROM sold WHERE grade NOT IN ('', 'UNGRADED') GROUP BY ALL)
SELECT g.cardid, g.variant, g.grade, g.month, sales, low, high, median, raw_median,
       CASE WHEN raw_median <> 0 THEN median / raw_median END AS premium
FROM guide g LEFT JOIN labels l ON l.code = g.variant
LEFT JOIN raw r ON r.cardid = g.cardid AND r.label = coalesce(l.label, g.variant) AND r.month = g.month
