-- Market value of every holding from the current change tables: graded sale price for graded
-- cards, else the card's latest daily price, else 0; sealed products from their latest price.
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
valued AS (
  SELECT 'card' AS kind, CAST(i.id AS VARCHAR) AS holding,
         CASE WHEN coalesce(i.grade <> 'Ungraded', false) AND g.price IS NOT NULL THEN g.price
              WHEN r.price IS NOT NULL THEN r.price ELSE 0 END AS value,
         CASE WHEN coalesce(i.grade <> 'Ungraded', false) AND g.price IS NOT NULL THEN 'graded'
              WHEN r.price IS NOT NULL THEN 'raw' ELSE 'none' END AS price_source
  FROM card_inventory i
  LEFT JOIN graded_current g ON g.cardid = i.cardid AND g.variant = i.variant AND g.grade = i.grade
  LEFT JOIN card_current r ON r.cardid = i.cardid AND r.variant = i.variant
  UNION ALL
  SELECT 'sealed', i.uuid, coalesce(p.price, 0),
         CASE WHEN p.price IS NOT NULL THEN 'sealed' ELSE 'none' END
  FROM sealed_inventory i LEFT JOIN sealed_current p ON p.sealedid = i.sealedid)
SELECT kind, holding, value, price_source FROM valued
