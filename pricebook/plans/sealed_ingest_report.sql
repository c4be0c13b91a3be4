-- Per set and day with a response: sealed quotes processed, products accepted and inserted,
-- unknown and NULL-priced product ids, failed responses and the set's priced-product count.
-- Inserted items are those new to the history as it stood before the day: rows loaded earlier.
WITH quotes AS (
  SELECT q.setid, q.fetched_at, CAST(u.pos - 1 AS INTEGER) AS pos,
         q.results[u.pos].productId AS productId, q.results[u.pos].marketPrice AS marketPrice,
         CAST(timezone('UTC', q.fetched_at) AS DATE) AS day
  FROM vendor_quotes q, LATERAL (SELECT unnest(generate_series(1, len(q.results))) AS pos) u
  WHERE q.results IS NOT NULL AND len(q.results) > 0),
products AS (
  SELECT setid, tcgp_id, min(sealedid) AS sealedid FROM sealed_products
  WHERE setid IS NOT NULL AND tcgp_id IS NOT NULL GROUP BY setid, tcgp_id),
outcomes AS (
  SELECT q.*, p.sealedid,
         CASE WHEN p.sealedid IS NULL THEN 'unknown_product'
              WHEN q.marketPrice IS NULL THEN 'null_price' ELSE 'accepted' END AS outcome
  FROM quotes q LEFT JOIN products p ON p.setid = q.setid AND p.tcgp_id = q.productId),
winners AS (
  SELECT sealedid, setid, day FROM (
    SELECT *, row_number() OVER (PARTITION BY sealedid, day ORDER BY fetched_at, pos, setid) AS rn
    FROM outcomes WHERE outcome = 'accepted')
  WHERE rn = 1),
days AS (
  SELECT setid, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
         count(*) FILTER (WHERE results IS NULL) AS failed
  FROM vendor_quotes GROUP BY ALL),
quote_stats AS (
  SELECT setid, day, count(*) AS processed,
         list_sort(list_distinct(list(productId) FILTER (WHERE outcome = 'unknown_product'))) AS unknown_products,
         list_sort(list_distinct(list(productId) FILTER (WHERE outcome = 'null_price'))) AS null_priced
  FROM outcomes GROUP BY ALL),
winner_stats AS (
  SELECT setid, day, count(*) AS accepted,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sealed_history h
           WHERE h.sealedid = w.sealedid AND h.updatedsource = w.day)) AS inserted
  FROM winners w GROUP BY ALL),
product_stats AS (
  SELECT setid, count(*) AS total_products FROM sealed_products
  WHERE setid IS NOT NULL AND tcgp_id IS NOT NULL GROUP BY setid)
SELECT d.setid, d.day, coalesce(q.processed, 0) AS processed, coalesce(w.accepted, 0) AS accepted,
       coalesce(w.inserted, 0) AS inserted, d.failed,
       len(coalesce(q.unknown_products, [])) + len(coalesce(q.null_priced, [])) + d.failed AS flagged,
       coalesce(q.unknown_products, CAST([] AS BIGINT[])) AS unknown_products,
       coalesce(q.null_priced, CAST([] AS BIGINT[])) AS null_priced,
       coalesce(p.total_products, 0) AS total_products
FROM days d
LEFT JOIN quote_stats q ON q.setid = d.setid AND q.day = d.day
LEFT JOIN winner_stats w ON w.setid = d.setid AND w.day = d.day
LEFT JOIN product_stats p ON p.setid = d.setid
