-- Owned holdings without a price, per item and variant: why, and the last price known.
WITH card_latest AS (SELECT max(updatedsource) AS l FROM price_history),
card_current AS (
  SELECT cardid, variant, price FROM (
    SELECT h.cardid, h.variant, h.price,
           row_number() OVER (PARTITION BY h.cardid, h.variant
                              ORDER BY h.updated, h.price NULLS LAST) AS rn
    FROM price_history h JOIN card_latest ON h.updatedsource = card_latest.l
    JOIN cards c ON c.cardid = h.cardid JOIN card_sets s ON s.setid = c.setid)
  WHERE rn = 1),
sealed_latest AS (SELECT max(updatedsource) AS l FROM sealed_history),
sealed_current AS (
  SELECT sealedid, price FROM (
    SELECT h.sealedid, h.price,
           row_number() OVER (PARTITION BY h.sealedid ORDER BY h.updated, h.price NULLS LAST) AS rn
    FROM sealed_history h JOIN sealed_latest ON h.updatedsource = sealed_latest.l
    JOIN sealed_products p ON p.sealedid = h.sealedid JOIN card_sets s ON s.setid = p.setid)
  WHERE rn = 1),
graded_current AS (
  SELECT cardid, variant, grade, price FROM (
    SELECT g.cardid, g.variant, g.grade, g.price,
           row_number() OVER (PARTITION BY g.cardid, g.variant, g.grade
                              ORDER BY g.sold_date DESC, g.id DESC) AS rn
    FROM graded_sales g JOIN cards c ON c.cardid = g.cardid JOIN card_sets s ON s.setid = c.setid
    WHERE g.price IS NOT NULL)
  WHERE rn = 1),
spellings(code, label) AS (VALUES ('normal', 'Normal'), ('holofoil', 'Holofoil'),
  ('reverseHolofoil', 'Reverse Holofoil'), ('1stEdition', '1st Edition'), ('unlimited', 'Unlimited'),
  ('1stEditionHolofoil', '1st Edition Holofoil'), ('unlimitedHolofoil', 'Unlimited Holofoil')),
pairs AS (SELECT code AS a, label AS b FROM spellings UNION ALL SELECT label, code FROM spellings),
items AS (
  SELECT 'card' AS kind, i.cardid AS item, i.variant, count(*) AS holdings FROM card_inventory i
  WHERE (i.status < 100 OR i.status IS NULL)
    AND NOT EXISTS (SELECT 1 FROM card_current r WHERE r.cardid = i.cardid AND r.variant = i.variant AND r.price IS NOT NULL)
    AND NOT (coalesce(i.grade <> 'Ungraded', false) AND EXISTS (
      SELECT 1 FROM graded_current g WHERE g.cardid = i.cardid AND g.variant = i.variant AND g.grade = i.grade))
  GROUP BY i.cardid, i.variant
  UNION ALL
  SELECT 'sealed', i.sealedid, NULL, count(*) FROM sealed_inventory i
  WHERE (i.status < 100 OR i.status IS NULL)
    AND NOT EXISTS (SELECT 1 FROM sealed_current r WHERE r.sealedid = i.sealedid AND r.price IS NOT NULL)
  GROUP BY i.sealedid),
known AS (
  SELECT 'card' AS kind, c.cardid AS item FROM cards c JOIN card_sets s ON s.setid = c.setid
  UNION ALL SELECT 'sealed', p.sealedid FROM sealed_products p JOIN card_sets s ON s.setid = p.setid),
dated AS (
  SELECT 'card' AS kind, cardid AS item, variant, updatedsource, updated, price FROM price_history WHERE variant IS NOT NULL
  UNION ALL SELECT 'sealed', sealedid, NULL, updatedsource, updated, price FROM sealed_history),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY kind, item, variant ORDER BY updatedsource DESC, updated, price) AS rn
  FROM dated WHERE updatedsource IS NOT NULL AND price IS NOT NULL),
found AS (
  SELECT i.*, o.price AS other_price, n.updatedsource AS old_day, n.price AS old_price,
         CASE WHEN k.item IS NULL THEN 'unknown_item'
              WHEN i.kind = 'card' AND i.variant IS NULL THEN 'no_variant'
              WHEN o.price IS NOT NULL THEN 'other_spelling'
              WHEN n.item IS NOT NULL THEN 'outdated' ELSE 'never_priced' END AS reason
  FROM items i
  LEFT JOIN known k ON k.kind = i.kind AND k.item = i.item
  LEFT JOIN pairs p ON p.a = i.variant
  LEFT JOIN card_current o ON i.kind = 'card' AND o.cardid = i.item AND o.variant = p.b
  LEFT JOIN newest n ON n.rn = 1 AND n.kind = i.kind AND n.item = i.item AND n.variant IS NOT DISTINCT FROM i.variant)
SELECT kind, item, variant, holdings, reason,
       CASE reason WHEN 'other_spelling' THEN (SELECT l FROM card_latest) WHEN 'outdated' THEN old_day END AS last_day,
       CASE reason WHEN 'other_spelling' THEN other_price WHEN 'outdated' THEN old_price END AS last_price
FROM found
