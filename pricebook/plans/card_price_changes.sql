-- Card change table in plain join form: one price per key and day (earliest load), the row on
-- the latest day, the day before, and the latest row in each horizon's seven-day band.
WITH latest AS (SELECT max(updatedsource) AS l FROM price_history),
ranked AS (
  SELECT cardid, variant, updatedsource AS day, price,
         row_number() OVER (PARTITION BY cardid, variant, updatedsource
                            ORDER BY updated, price NULLS LAST) AS rn
  FROM price_history WHERE updatedsource IS NOT NULL),
daily AS (SELECT cardid, variant, day, price FROM ranked WHERE rn = 1),
known AS (SELECT c.cardid FROM cards c JOIN card_sets s ON c.setid = s.setid),
cur AS (
  SELECT d.cardid, d.variant, d.price, latest.l
  FROM daily d JOIN latest ON d.day = latest.l
  WHERE d.cardid IN (SELECT cardid FROM known)),
horizons AS (
  SELECT * FROM (VALUES ('1w', 7, 0), ('1m', 0, 1), ('3m', 0, 3), ('6m', 0, 6), ('1y', 0, 12))
  AS t(label, days, months)),
targets AS (
  SELECT c.cardid, c.variant, h.label,
         CAST(CAST(c.l - to_months(h.months) AS DATE) - h.days AS DATE) AS t
  FROM cur c CROSS JOIN horizons h),
band AS (
  SELECT t.cardid, t.variant, t.label, arg_max_null(d.price, d.day) AS p
  FROM targets t LEFT JOIN daily d
    ON d.cardid = t.cardid AND d.variant = t.variant AND d.day > t.t - 7 AND d.day <= t.t
  GROUP BY t.cardid, t.variant, t.label),
wide AS (
  SELECT cardid, variant,
         max(CASE WHEN label = '1w' THEN p END) AS p1w,
         max(CASE WHEN label = '1m' THEN p END) AS p1m,
         max(CASE WHEN label = '3m' THEN p END) AS p3m,
         max(CASE WHEN label = '6m' THEN p END) AS p6m,
         max(CASE WHEN label = '1y' THEN p END) AS p1y
  FROM band GROUP BY cardid, variant),
prev AS (
  SELECT c.cardid, c.variant, d.price AS pp
  FROM cur c JOIN daily d ON d.cardid = c.cardid AND d.variant = c.variant AND d.day = c.l - 1)
SELECT c.cardid, c.variant,
       c.price AS current_price, p.pp AS previous_price,
       CASE WHEN p.pp <> 0 THEN CAST(c.price - p.pp AS DOUBLE) / CAST(p.pp AS DOUBLE) * 100 END AS percentage_change,
       c.l AS latest_update_date, CAST(c.l - 3 AS DATE) AS previous_update_date,
       w.p1w AS previous_price_1w, CAST(c.price - w.p1w AS DECIMAL(18,2)) AS price_change_1w,
       CASE WHEN w.p1w <> 0 THEN CAST(c.price - w.p1w AS DOUBLE) / CAST(w.p1w AS DOUBLE) * 100 END AS percentage_change_1w,
       w.p1m AS previous_price_1m, CAST(c.price - w.p1m AS DECIMAL(18,2)) AS price_change_1m,
       CASE WHEN w.p1m <> 0 THEN CAST(c.price - w.p1m AS DOUBLE) / CAST(w.p1m AS DOUBLE) * 100 END AS percentage_change_1m,
       w.p3m AS previous_price_3m, CAST(c.price - w.p3m AS DECIMAL(18,2)) AS price_change_3m,
       CASE WHEN w.p3m <> 0 THEN CAST(c.price - w.p3m AS DOUBLE) / CAST(w.p3m AS DOUBLE) * 100 END AS percentage_change_3m,
       w.p6m AS previous_price_6m, CAST(c.price - w.p6m AS DECIMAL(18,2)) AS price_change_6m,
       CASE WHEN w.p6m <> 0 THEN CAST(c.price - w.p6m AS DOUBLE) / CAST(w.p6m AS DOUBLE) * 100 END AS percentage_change_6m,
       w.p1y AS previous_price_1y, CAST(c.price - w.p1y AS DECIMAL(18,2)) AS price_change_1y,
       CASE WHEN w.p1y <> 0 THEN CAST(c.price - w.p1y AS DOUBLE) / CAST(w.p1y AS DOUBLE) * 100 END AS percentage_change_1y
FROM cur c
LEFT JOIN prev p ON p.cardid = c.cardid AND p.variant = c.variant
LEFT JOIN wide w ON w.cardid = c.cardid AND w.variant = c.variant
