-- One row per element of every landed quote response, with its 0-based position.
SELECT q.setid, q.fetched_at, q.batch_no, CAST(u.pos - 1 AS INTEGER) AS pos,
       q.results[u.pos].productId AS productId, q.results[u.pos].subTypeName AS subTypeName,
       q.results[u.pos].marketPrice AS marketPrice
FROM vendor_quotes q, LATERAL (SELECT unnest(generate_series(1, len(q.results))) AS pos) u
WHERE q.results IS NOT NULL AND len(q.results) > 0
