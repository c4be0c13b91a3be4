-- Graded change table in plain join form: per key of known cards, the newest priced sale, the
-- newest priced sale strictly before it, and the newest priced sale at or before each horizon.
WITH priced AS (
  SELECT g.* FROM graded_sales g
  JOIN cards c ON c.cardid = g.cardid JOIN card_sets s ON s.setid = c.setid
  WHERE g.price IS NOT NULL),
cur AS (
  SELECT cardid, variant, grade, price, sold_date FROM (
    SELECT *, row_number() OVER (PARTITION BY cardid, variant, grade
                                 ORDER BY sold_date DESC, id DESC) AS rn FROM priced)
  WHERE rn = 1),
prev AS (
  SELECT * FROM (
    SELECT c.cardid, c.variant, c.grade, p.price, p.sold_date,
           row_number() OVER (PARTITION BY c.cardid, c.variant, c.grade
                              ORDER BY p.sold_date DESC, p.id DESC) AS rn
    FROM cur c JOIN priced p
      ON p.cardid = c.cardid AND p.variant = c.variant AND p.grade = c.grade
     AND p.sold_date < c.sold_date)
  WHERE rn = 1),
horizons AS (
  SELECT * FROM (VALUES ('1w', 7, 0), ('1m', 0, 1), ('3m', 0, 3), ('6m', 0, 6), ('1y', 0, 12))
  AS t(label, days, months)),
answers AS (
  SELECT * FROM (
    SELECT c.cardid, c.variant, c.grade, h.label, p.price,
           row_number() OVER (PARTITION BY c.cardid, c.variant, c.grade, h.label
                              ORDER BY p.sold_date DESC, p.id DESC) AS rn
    FROM cur c CROSS JOIN horizons h JOIN priced p
      ON p.cardid = c.cardid AND p.variant = c.variant AND p.grade = c.grade
     AND p.sold_date <= timezone('UTC', timezone('UTC', c.sold_date) - to_months(h.months) - to_days(h.days)))
  WHERE rn = 1),
wide AS (
  SELECT cardid, variant, grade,
         max(CASE WHEN label = '1w' THEN price END) AS p1w,
         max(CASE WHEN label = '1m' THEN price END) AS p1m,
         max(CASE WHEN label = '3m' THEN price END) AS p3m,
         max(CASE WHEN label = '6m' THEN price END) AS p6m,
         max(CASE WHEN label = '1y' THEN price END) AS p1y
  FROM answers GROUP BY ALL)
SELECT c.cardid, c.variant, c.grade,
       c.price AS current_price, p.price AS previous_price,
       CASE WHEN p.price > 0 THEN CAST(c.price - p.price AS DOUBLE) / CAST(p.price AS DOUBLE) * 100 END AS percentage_change,
       CAST(timezone('UTC', c.sold_date) AS DATE) AS latest_update_date,
       CAST(timezone('UTC', p.sold_date) AS DATE) AS previous_update_date,
       w.p1w AS previous_price_1w, CAST(c.price - w.p1w AS DECIMAL(18,2)) AS price_change_1w,
       CASE WHEN w.p1w > 0 THEN CAST(c.price - w.p1w AS DOUBLE) / CAST(w.p1w AS DOUBLE) * 100 END AS percentage_change_1w,
       w.p1m AS previous_price_1m, CAST(c.price - w.p1m AS DECIMAL(18,2)) AS price_change_1m,
       CASE WHEN w.p1m > 0 THEN CAST(c.price - w.p1m AS DOUBLE) / CAST(w.p1m AS DOUBLE) * 100 END AS percentage_change_1m,
       w.p3m AS previous_price_3m, CAST(c.price - w.p3m AS DECIMAL(18,2)) AS price_change_3m,
       CASE WHEN w.p3m > 0 THEN CAST(c.price - w.p3m AS DOUBLE) / CAST(w.p3m AS DOUBLE) * 100 END AS percentage_change_3m,
       w.p6m AS previous_price_6m, CAST(c.price - w.p6m AS DECIMAL(18,2)) AS price_change_6m,
       CASE WHEN w.p6m > 0 THEN CAST(c.price - w.p6m AS DOUBLE) / CAST(w.p6m AS DOUBLE) * 100 END AS percentage_change_6m,
       w.p1y AS previous_price_1y, CAST(c.price - w.p1y AS DECIMAL(18,2)) AS price_change_1y,
       CASE WHEN w.p1y > 0 THEN CAST(c.price - w.p1y AS DOUBLE) / CAST(w.p1y AS DOUBLE) * 100 END AS percentage_change_1y
FROM cur c
LEFT JOIN prev p ON p.cardid = c.cardid AND p.variant = c.variant AND p.grade = c.grade
LEFT JOIN wide w ON w.cardid = c.cardid AND w.variant = c.variant AND w.grade = c.grade
