-- Per mapped set, the sum of its cards' prices loaded on the set's latest UTC load day.
WITH rows AS (
  SELECT c.setid, h.price, CAST(timezone('UTC', h.updated) AS DATE) AS load_day
  FROM price_history h JOIN cards c ON c.cardid = h.cardid),
last_day AS (SELECT setid, max(load_day) AS load_day FROM rows GROUP BY setid),
mapped AS (SELECT DISTINCT c.setid FROM price_map m JOIN cards c ON c.cardid = m.cardid)
SELECT r.setid, r.load_day, CAST(sum(r.price) AS DECIMAL(18,2)) AS total_value
FROM rows r JOIN last_day l ON l.setid = r.setid AND l.load_day = r.load_day
WHERE r.setid IN (SELECT setid FROM mapped)
GROUP BY r.setid, r.load_day
HAVING sum(r.price) IS NOT NULL
