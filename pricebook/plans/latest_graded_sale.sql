-- Newest priced sale per card, variant and grade (NULL parts group together); ties go to the
-- higher id.
SELECT cardid, variant, grade, id, price, sold_date FROM (
  SELECT *, row_number() OVER (PARTITION BY cardid, variant, grade
                               ORDER BY sold_date DESC, id DESC) AS rn
  FROM graded_sales WHERE price IS NOT NULL)
WHERE rn = 1
