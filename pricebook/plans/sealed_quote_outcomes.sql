-- Every quote classified against its set's sealed products, ignoring variant labels.
WITH quotes AS (
  SELECT q.setid, q.fetched_at, CAST(u.pos - 1 AS INTEGER) AS pos,
         q.results[u.pos].productId AS productId, q.results[u.pos].marketPrice AS marketPrice
  FROM vendor_quotes q, LATERAL (SELECT unnest(generate_series(1, len(q.results))) AS pos) u
  WHERE q.results IS NOT NULL AND len(q.results) > 0),
products AS (
  SELECT setid, tcgp_id, min(sealedid) AS sealedid FROM sealed_products
  WHERE setid IS NOT NULL AND tcgp_id IS NOT NULL GROUP BY setid, tcgp_id)
SELECT q.setid, q.fetched_at, q.pos, q.productId, q.marketPrice,
       CASE WHEN p.sealedid IS NULL THEN 'unknown_product'
            WHEN q.marketPrice IS NULL THEN 'null_price' ELSE 'accepted' END AS outcome,
       p.sealedid
FROM quotes q LEFT JOIN products p ON p.setid = q.setid AND p.tcgp_id = q.productId
