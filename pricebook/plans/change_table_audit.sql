-- Per set: rows of the card change table, keys with two or more rows on one day, and status.
WITH latest AS (SELECT max(updatedsource) AS l FROM price_history),
known AS (SELECT c.cardid, c.setid FROM cards c JOIN card_sets s ON s.setid = c.setid),
result_rows AS (
  SELECT k.setid, count(DISTINCT (h.cardid, h.variant)) AS n
  FROM price_history h JOIN latest ON h.updatedsource = latest.l JOIN known k ON k.cardid = h.cardid
  GROUP BY k.setid),
dup_keys AS (
  SELECT setid, count(DISTINCT (cardid, variant)) AS n FROM (
    SELECT c.setid, h.cardid, h.variant, h.updatedsource
    FROM price_history h JOIN cards c ON c.cardid = h.cardid
    WHERE h.updatedsource IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2)
  GROUP BY setid),
per_set AS (
  SELECT s.setid, coalesce(r.n, 0) AS row_count, coalesce(d.n, 0) AS bad_keys
  FROM card_sets s LEFT JOIN result_rows r ON r.setid = s.setid LEFT JOIN dup_keys d ON d.setid = s.setid)
SELECT setid, row_count, bad_keys,
       CASE WHEN bad_keys > 0 THEN 'failed' ELSE 'complete' END AS status,
       (SELECT count(*) FROM per_set WHERE bad_keys > 0) = 0 AS all_complete
FROM per_set
