-- Per user: owned card counts and value, graded count and sold count.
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
  FROM sealed_inventory i LEFT JOIN sealed_current p ON p.sealedid = i.sealedid),
holdings AS (
  SELECT 'card' AS kind, CAST(id AS VARCHAR) AS holding, userid, cardid AS item,
         coalesce(variant, '') AS variant_text,
         (status < 100 OR status IS NULL) AS owned, coalesce(status >= 100, false) AS sold,
         coalesce(grade <> 'Ungraded', false) AS graded
  FROM card_inventory WHERE userid IS NOT NULL
  UNION ALL
  SELECT 'sealed', uuid, userid, sealedid, '', (status < 100 OR status IS NULL),
         coalesce(status >= 100, false), false
  FROM sealed_inventory WHERE userid IS NOT NULL),
ledger AS (
  SELECT 'card' AS kind, CAST(inventory_id AS VARCHAR) AS holding, transaction_type AS t,
         coalesce(amount_usd, 0) AS amount FROM card_txns
  UNION ALL
  SELECT 'sealed', inventory_uuid, transaction_type, coalesce(amount_usd, 0) FROM sealed_txns),
sums AS (
  SELECT kind, holding,
         sum(CASE WHEN t = 100 THEN amount ELSE 0 END) AS purchases,
         sum(CASE WHEN t BETWEEN 101 AND 104 THEN amount ELSE 0 END) AS other_costs,
         sum(CASE WHEN t BETWEEN 200 AND 201 THEN amount ELSE 0 END) AS sales
  FROM ledger GROUP BY kind, holding),
full_rows AS (
  SELECT h.*, coalesce(s.purchases, 0) AS purchases, coalesce(s.other_costs, 0) AS other_costs,
         coalesce(s.sales, 0) AS sales, coalesce(v.value, 0) AS value
  FROM holdings h
  LEFT JOIN sums s ON s.kind = h.kind AND s.holding = h.holding
  LEFT JOIN valued v ON v.kind = h.kind AND v.holding = h.holding)
SELECT userid,
       count(*) FILTER (WHERE owned) AS total_cards,
       count(DISTINCT item) FILTER (WHERE owned) AS total_unique_cards,
       count(DISTINCT (item, variant_text)) FILTER (WHERE owned) AS unique_cards_with_variant,
       coalesce(sum(value) FILTER (WHERE owned), 0) AS cards_value,
       count(*) FILTER (WHERE owned AND graded) AS graded,
       count(*) FILTER (WHERE sold) AS cards_sold
FROM full_rows WHERE kind = 'card' GROUP BY userid
