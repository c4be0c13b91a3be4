-- Each priced sale with the last earlier sale of its key and the last one by each horizon.
WITH last AS (
  SELECT cardid, variant, grade, sold_date::TIMESTAMP AS sold_date, arg_max(price, id) AS price
  FROM graded_sales WHERE price IS NOT NULL GROUP BY ALL
), sales AS (
  SELECT * REPLACE (sold_date::TIMESTAMP AS sold_date) FROM graded_sales WHERE price IS NOT NULL
)
SELECT s.id, s.cardid, s.variant, s.grade, s.price, s.sold_date,
       b.price AS previous_price, CASE WHEN b.price > 0 THEN (s.price - b.price)::DOUBLE / b.price * 100 END AS percentage_change,
       h1w.price AS previous_price_1w, CASE WHEN h1w.price > 0 THEN (s.price - h1w.price)::DOUBLE / h1w.price * 100 END AS percentage_change_1w,
       h1m.price AS previous_price_1m, CASE WHEN h1m.price > 0 THEN (s.price - h1m.price)::DOUBLE / h1m.price * 100 END AS percentage_change_1m,
       h3m.price AS previous_price_3m, CASE WHEN h3m.price > 0 THEN (s.price - h3m.price)::DOUBLE / h3m.price * 100 END AS percentage_change_3m,
       h6m.price AS previous_price_6m, CASE WHEN h6m.price > 0 THEN (s.price - h6m.price)::DOUBLE / h6m.price * 100 END AS percentage_change_6m,
       h1y.price AS previous_price_1y, CASE WHEN h1y.price > 0 THEN (s.price - h1y.price)::DOUBLE / h1y.price * 100 END AS percentage_change_1y
FROM sales s
ASOF LEFT JOIN last b ON s.cardid = b.cardid AND s.variant = b.variant AND s.grade = b.grade AND s.sold_date > b.sold_date
ASOF LEFT JOIN last h1w ON s.cardid = h1w.cardid AND s.variant = h1w.variant AND s.grade = h1w.grade
  AND s.sold_date - INTERVAL 7 DAY >= h1w.sold_date
ASOF LEFT JOIN last h1m ON s.cardid = h1m.cardid AND s.variant = h1m.variant AND s.grade = h1m.grade
  AND s.sold_date - INTERVAL 1 MONTH >= h1m.sold_date
ASOF LEFT JOIN last h3m ON s.cardid = h3m.cardid AND s.variant = h3m.variant AND s.grade = h3m.grade
  AND s.sold_date - INTERVAL 3 MONTH >= h3m.sold_date
ASOF LEFT JOIN last h6m ON s.cardid = h6m.cardid AND s.variant = h6m.variant AND s.grade = h6m.grade
  AND s.sold_date - INTERVAL 6 MONTH >= h6m.sold_date
ASOF LEFT JOIN last h1y ON s.cardid = h1y.cardid AND s.variant = h1y.variant AND s.grade = h1y.grade
  AND s.sold_date - INTERVAL 12 MONTH >= h1y.sold_date
