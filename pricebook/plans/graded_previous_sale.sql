-- Per key, the newest priced sale strictly before the key's newest priced sale.
WITH priced AS (SELECT * FROM graded_sales WHERE price IS NOT NULL),
cur AS (
  SELECT cardid, variant, grade, sold_date FROM (
    SELECT *, row_number() OVER (PARTITION BY cardid, variant, grade
                                 ORDER BY sold_date DESC, id DESC) AS rn FROM priced)
  WHERE rn = 1),
prev AS (
  SELECT c.cardid, c.variant, c.grade, p.id, p.price, p.sold_date,
         row_number() OVER (PARTITION BY c.cardid, c.variant, c.grade
                            ORDER BY p.sold_date DESC, p.id DESC) AS rn
  FROM cur c JOIN priced p
    ON p.cardid = c.cardid AND p.variant = c.variant AND p.grade = c.grade
   AND p.sold_date < c.sold_date)
SELECT c.cardid, c.variant, c.grade, p.id AS prev_id, p.price AS prev_price,
       p.sold_date AS prev_sold_date
FROM cur c
LEFT JOIN (SELECT * FROM prev WHERE rn = 1) p
  ON p.cardid = c.cardid AND p.variant = c.variant AND p.grade = c.grade
