-- Per user, active card holdings valued from the card's latest raw price map (missing gives 0).
WITH snap AS (
  SELECT cardid, tcgplayer.prices AS prices,
         CAST(try_strptime(tcgplayer.updatedAt, '%Y/%m/%d') AS DATE) AS updatedsource FROM cards),
latest AS (
  SELECT cardid, prices FROM (
    SELECT *, row_number() OVER (PARTITION BY cardid ORDER BY updatedsource DESC NULLS LAST) AS rn
    FROM snap)
  WHERE rn = 1),
active AS (
  SELECT userid, cardid, variant FROM card_inventory
  WHERE userid IS NOT NULL AND (status < 100 OR status IS NULL))
SELECT a.userid, count(*) AS holdings,
       CAST(sum(coalesce(l.prices[a.variant].market, 0)) AS DECIMAL(18,2)) AS value
FROM active a LEFT JOIN latest l ON l.cardid = a.cardid
GROUP BY a.userid
