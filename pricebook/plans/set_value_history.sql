-- Every set on every day, each item at its last price dated by then.
WITH daily AS (
  SELECT c.setid, h.cardid, h.variant, h.updatedsource AS day, h.price
  FROM price_history h JOIN cards c ON c.cardid = h.cardid
  WHERE h.updatedsource IS NOT NULL AND h.price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY h.cardid, h.variant, h.updatedsource ORDER BY h.updated, h.price) = 1),
days AS (
  SELECT setid, CAST(unnest(generate_series(first_day, (SELECT max(day) FROM daily), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT setid, min(day) AS first_day FROM daily GROUP BY setid)),
spans AS (
  SELECT *, lead(day) OVER (PARTITION BY cardid, variant ORDER BY day) AS next_day FROM daily)
SELECT d.setid, d.day, CAST(sum(s.price) AS DECIMAL(18,2)) AS value, count(*) AS items, count(*) FILTER (s.day = d.day) AS priced
FROM days d JOIN spans s ON s.setid = d.setid AND s.day <= d.day AND (s.next_day > d.day OR s.next_day IS NULL)
GROUP BY d.setid, d.day
