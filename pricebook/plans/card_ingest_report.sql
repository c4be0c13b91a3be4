-- Per set and day with a response: processed, accepted and inserted counts, unknown and
-- NULL-priced product ids, failed responses and the set's mapping counts.
-- Inserted items are those that the history doesn't hold for that day.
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
, fresh AS (
  SELECT w.* FROM winners w
  WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.cardid = w.cardid
    AND h.variant IS NOT DISTINCT FROM w.variant AND h.updatedsource IS NOT DISTINCT FROM w.updatedsource)),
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
  SELECT w.setid, w.updatedsource AS day, count(*) AS accepted,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fresh f WHERE f.setid = w.setid
           AND f.cardid = w.cardid AND f.variant = w.variant AND f.updatedsource = w.updatedsource)) AS inserted
  FROM winners w GROUP BY ALL),
mapping_stats AS (
  SELECT setid, count(*) AS total_mappings, count(DISTINCT (cardid, pf_variant)) AS unique_mappings
  FROM mapping_rows GROUP BY setid)
SELECT d.setid, d.day, coalesce(q.processed, 0) AS processed, coalesce(w.accepted, 0) AS accepted,
       coalesce(w.inserted, 0) AS inserted, d.failed,
       len(coalesce(q.unknown_products, [])) + len(coalesce(q.null_priced, [])) + d.failed AS flagged,
       coalesce(q.unknown_products, CAST([] AS BIGINT[])) AS unknown_products,
       coalesce(q.null_priced, CAST([] AS BIGINT[])) AS null_priced,
       coalesce(m.total_mappings, 0) AS total_mappings, coalesce(m.unique_mappings, 0) AS unique_mappings,
       coalesce(m.total_mappings, 0) - coalesce(m.unique_mappings, 0) AS duplicate_mappings
FROM days d
LEFT JOIN quote_stats q ON q.setid = d.setid AND q.day = d.day
LEFT JOIN winner_stats w ON w.setid = d.setid AND w.day = d.day
LEFT JOIN mapping_stats m ON m.setid = d.setid
