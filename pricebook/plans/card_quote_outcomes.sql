-- Every card quote classified by what matching against its set's mappings does with it.
WITH quotes AS (
  SELECT q.setid, q.fetched_at, CAST(u.pos - 1 AS INTEGER) AS pos,
         q.results[u.pos].productId AS productId, q.results[u.pos].subTypeName AS subTypeName,
         q.results[u.pos].marketPrice AS marketPrice,
         CAST(timezone('UTC', q.fetched_at) AS DATE) AS day
  FROM vendor_quotes q, LATERAL (SELECT unnest(generate_series(1, len(q.results))) AS pos) u
  WHERE q.results IS NOT NULL AND len(q.results) > 0),
mapping_rows AS (
  SELECT DISTINCT c.setid, p.cardid, p.tcgp_id, p.tcgp_variant, p.pf_variant
  FROM price_map p JOIN cards c ON c.cardid = p.cardid WHERE p.tcgp_id IS NOT NULL),
mappings AS (
  SELECT setid, tcgp_id, tcgp_variant, cardid, pf_variant FROM (
    SELECT *, row_number() OVER (PARTITION BY setid, tcgp_id, tcgp_variant
                                 ORDER BY cardid, pf_variant) AS rn FROM mapping_rows)
  WHERE rn = 1),
outcomes AS (
  SELECT q.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM mapping_rows r WHERE r.setid = q.setid AND r.tcgp_id = q.productId)
              THEN 'unknown_product'
              WHEN m.cardid IS NULL THEN 'unmapped_variant'
              WHEN q.marketPrice IS NULL THEN 'null_price'
              ELSE 'accepted' END AS outcome,
         m.cardid, m.pf_variant AS variant
  FROM quotes q
  LEFT JOIN mappings m ON m.setid = q.setid AND m.tcgp_id = q.productId AND m.tcgp_variant = q.subTypeName),
winners AS (
  SELECT setid, cardid, variant, marketPrice AS price, day AS updatedsource FROM (
    SELECT *, row_number() OVER (PARTITION BY setid, cardid, variant, day
                                 ORDER BY productId, fetched_at, pos) AS rn
    FROM outcomes WHERE outcome = 'accepted')
  WHERE rn = 1)
SELECT setid, fetched_at, pos, productId, subTypeName, marketPrice, outcome, cardid, variant FROM outcomes
