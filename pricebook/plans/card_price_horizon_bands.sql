-- The card change table's horizon look-ups in long form: per key and horizon, the latest day
-- in (target - 7 days, target] and the earliest-loaded price of that day.
WITH latest AS (SELECT max(updatedsource) AS l FROM price_history),
ranked AS (
  SELECT cardid, variant, updatedsource AS day, price,
         row_number() OVER (PARTITION BY cardid, variant, updatedsource
                            ORDER BY updated, price NULLS LAST) AS rn
  FROM price_history WHERE updatedsource IS NOT NULL),
daily AS (SELECT cardid, variant, day, price FROM ranked WHERE rn = 1),
keys AS (
  SELECT DISTINCT d.cardid, d.variant, latest.l
  FROM daily d JOIN latest ON d.day = latest.l
  JOIN cards c ON c.cardid = d.cardid JOIN card_sets s ON s.setid = c.setid),
horizons AS (
  SELECT * FROM (VALUES ('1w', 7, 0), ('1m', 0, 1), ('3m', 0, 3), ('6m', 0, 6), ('1y', 0, 12))
  AS t(label, days, months)),
targets AS (
  SELECT k.cardid, k.variant, h.label AS horizon,
         CAST(CAST(k.l - to_months(h.months) AS DATE) - h.days AS DATE) AS target
  FROM keys k CROSS JOIN horizons h),
found AS (
  SELECT t.cardid, t.variant, t.horizon, t.target, max(d.day) AS found_day
  FROM targets t LEFT JOIN daily d
    ON d.cardid = t.cardid AND d.variant = t.variant AND d.day > t.target - 7 AND d.day <= t.target
  GROUP BY ALL)
SELECT f.cardid, f.variant, f.horizon, f.target, f.found_day, d.price
FROM found f LEFT JOIN daily d
  ON d.cardid = f.cardid AND d.variant = f.variant AND d.day = f.found_day
