-- Per graded key and horizon, the newest priced sale at or before the current sale's time
-- minus the horizon (calendar months clamped to month end, time of day kept), on the UTC
-- calendar whatever the session time zone.
WITH priced AS (SELECT * FROM graded_sales WHERE price IS NOT NULL),
cur AS (
  SELECT cardid, variant, grade, sold_date FROM (
    SELECT *, row_number() OVER (PARTITION BY cardid, variant, grade
                                 ORDER BY sold_date DESC, id DESC) AS rn FROM priced)
  WHERE rn = 1),
horizons AS (
  SELECT * FROM (VALUES ('1w', 7, 0), ('1m', 0, 1), ('3m', 0, 3), ('6m', 0, 6), ('1y', 0, 12))
  AS t(label, days, months)),
targets AS (
  SELECT c.cardid, c.variant, c.grade, h.label AS horizon,
         timezone('UTC', timezone('UTC', c.sold_date) - to_months(h.months) - to_days(h.days)) AS target
  FROM cur c CROSS JOIN horizons h),
answers AS (
  SELECT t.cardid, t.variant, t.grade, t.horizon, p.id, p.price, p.sold_date,
         row_number() OVER (PARTITION BY t.cardid, t.variant, t.grade, t.horizon
                            ORDER BY p.sold_date DESC, p.id DESC) AS rn
  FROM targets t JOIN priced p
    ON p.cardid = t.cardid AND p.variant = t.variant AND p.grade = t.grade
   AND p.sold_date <= t.target)
SELECT t.cardid, t.variant, t.grade, t.horizon, t.target, a.id, a.price, a.sold_date
FROM targets t
LEFT JOIN (SELECT * FROM answers WHERE rn = 1) a
  ON a.cardid = t.cardid AND a.variant = t.variant AND a.grade = t.grade AND a.horizon = t.horizon
