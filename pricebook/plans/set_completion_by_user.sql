-- Per user and set with an owned card: cards owned and missing, and what the missing ones cost.
WITH latest AS (SELECT max(updatedsource) AS l FROM price_history),
variants AS (
  SELECT cardid, price, row_number() OVER (PARTITION BY cardid, variant ORDER BY updated, price NULLS LAST) AS rn
  FROM price_history, latest WHERE updatedsource = l),
prices AS (SELECT cardid, min(price) AS price FROM variants WHERE rn = 1 GROUP BY cardid),
catalogue AS (
  SELECT c.cardid, c.setid, CASE WHEN s.setid IS NOT NULL THEN p.price END AS price
  FROM cards c LEFT JOIN card_sets s ON s.setid = c.setid LEFT JOIN prices p ON p.cardid = c.cardid),
held AS (
  SELECT DISTINCT i.userid, c.setid, c.cardid FROM card_inventory i JOIN cards c ON c.cardid = i.cardid
  WHERE i.userid IS NOT NULL AND (i.status < 100 OR i.status IS NULL)),
users AS (SELECT DISTINCT userid, setid FROM held)
SELECT u.userid, u.setid, count(*) AS set_cards, count(h.cardid) AS owned_cards,
       count(*) - count(h.cardid) AS missing_cards, 100.0 * count(h.cardid) / count(*) AS percent_complete,
       coalesce(sum(k.price) FILTER (WHERE h.cardid IS NULL), 0) AS missing_cost,
       count(*) FILTER (WHERE h.cardid IS NULL AND k.price IS NULL) AS missing_unpriced
FROM users u JOIN catalogue k ON k.setid = u.setid
LEFT JOIN held h ON h.userid = u.userid AND h.cardid = k.cardid
GROUP BY u.userid, u.setid
