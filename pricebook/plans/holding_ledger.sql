-- Per holding, the sums of its purchase, other-cost and sale ledger rows (zero when none).
WITH card_sums AS (
  SELECT inventory_id,
         sum(CASE WHEN transaction_type = 100 THEN coalesce(amount_usd, 0) ELSE 0 END) AS p,
         sum(CASE WHEN transaction_type BETWEEN 101 AND 104 THEN coalesce(amount_usd, 0) ELSE 0 END) AS o,
         sum(CASE WHEN transaction_type BETWEEN 200 AND 201 THEN coalesce(amount_usd, 0) ELSE 0 END) AS s
  FROM card_txns GROUP BY inventory_id),
sealed_sums AS (
  SELECT inventory_uuid,
         sum(CASE WHEN transaction_type = 100 THEN coalesce(amount_usd, 0) ELSE 0 END) AS p,
         sum(CASE WHEN transaction_type BETWEEN 101 AND 104 THEN coalesce(amount_usd, 0) ELSE 0 END) AS o,
         sum(CASE WHEN transaction_type BETWEEN 200 AND 201 THEN coalesce(amount_usd, 0) ELSE 0 END) AS s
  FROM sealed_txns GROUP BY inventory_uuid)
SELECT 'card' AS kind, CAST(i.id AS VARCHAR) AS holding,
       coalesce(t.p, 0) AS purchases, coalesce(t.o, 0) AS other_costs, coalesce(t.s, 0) AS sales
FROM card_inventory i LEFT JOIN card_sums t ON t.inventory_id = i.id
UNION ALL
SELECT 'sealed', i.uuid, coalesce(t.p, 0), coalesce(t.o, 0), coalesce(t.s, 0)
FROM sealed_inventory i LEFT JOIN sealed_sums t ON t.inventory_uuid = i.uuid
