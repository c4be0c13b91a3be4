-- Quotes that dropped out for want of a variant's mapping, with the mapping that each card lacks.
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
  WHERE rn = 1),
ingested AS (
SELECT w.* FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.cardid = w.cardid
  AND h.variant IS NOT DISTINCT FROM w.variant AND h.updatedsource IS NOT DISTINCT FROM w.updatedsource)),
labels AS (SELECT * FROM (VALUES ('normal', 'Normal'), ('holofoil', 'Holofoil'), ('reverseHolofoil', 'Reverse Holofoil'),
  ('1stEdition', '1st Edition'), ('unlimited', 'Unlimited'), ('1stEditionHolofoil', '1st Edition Holofoil'),
  ('unlimitedHolofoil', 'Unlimited Holofoil')) AS t(code, label)),
meant AS (
  SELECT o.setid, r.cardid, o.productId AS tcgp_id, o.subTypeName AS tcgp_variant, o.day, o.marketPrice,
         CASE WHEN EXISTS (SELECT 1 FROM price_map p WHERE p.cardid = r.cardid AND p.pf_variant = l.label)
               AND NOT EXISTS (SELECT 1 FROM price_map p WHERE p.cardid = r.cardid AND p.pf_variant = l.code)
              THEN l.label ELSE l.code END AS pf_variant
  FROM outcomes o
  JOIN labels l ON lower(replace(l.label, ' ', '')) = lower(regexp_replace(o.subTypeName, '\s', '', 'g'))
  JOIN (SELECT DISTINCT setid, tcgp_id, cardid FROM mapping_rows) r ON r.setid = o.setid AND r.tcgp_id = o.productId
  JOIN cards c ON c.cardid = r.cardid AND list_contains(map_keys(c.tcgplayer.prices), l.code)
  WHERE o.outcome = 'unmapped_variant')
SELECT setid, cardid, tcgp_id, tcgp_variant, pf_variant, count(*) AS quotes,
       count(DISTINCT CASE WHEN marketPrice IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM price_history h WHERE h.cardid = m.cardid AND h.variant = m.pf_variant AND h.updatedsource = m.day)
         AND NOT EXISTS (SELECT 1 FROM ingested i WHERE i.cardid = m.cardid AND i.variant = m.pf_variant AND i.updatedsource = m.day)
         THEN day END) AS lost_days
FROM meant m GROUP BY ALL
