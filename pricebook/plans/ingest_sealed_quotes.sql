-- New daily sealed prices from landed quotes: first winner per product and day, not yet in history.
WITH quotes AS (
  SELECT q.setid, q.fetched_at, CAST(u.pos - 1 AS INTEGER) AS pos,
         q.results[u.pos].productId AS productId, q.results[u.pos].marketPrice AS marketPrice,
         CAST(timezone('UTC', q.fetched_at) AS DATE) AS day
  FROM vendor_quotes q, LATERAL (SELECT unnest(generate_series(1, len(q.results))) AS pos) u
  WHERE q.results IS NOT NULL AND len(q.results) > 0),
products AS (
  SELECT setid, tcgp_id, min(sealedid) AS sealedid FROM sealed_products
  WHERE setid IS NOT NULL AND tcgp_id IS NOT NULL GROUP BY setid, tcgp_id),
winners AS (
  SELECT sealedid, setid, price, updatedsource FROM (
    SELECT p.sealedid, q.setid, q.marketPrice AS price, q.day AS updatedsource,
           row_number() OVER (PARTITION BY p.sealedid, q.day ORDER BY q.fetched_at, q.pos, q.setid) AS rn
    FROM quotes q JOIN products p ON p.setid = q.setid AND p.tcgp_id = q.productId
    WHERE q.marketPrice IS NOT NULL)
  WHERE rn = 1)
SELECT w.* FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM sealed_history h
                  WHERE h.sealedid = w.sealedid AND h.updatedsource = w.updatedsource)
