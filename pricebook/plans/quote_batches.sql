-- Each set's distinct mapped card product ids, ascending, cut into request batches of 50.
WITH ids AS (
  SELECT DISTINCT c.setid, m.tcgp_id
  FROM price_map m JOIN cards c ON c.cardid = m.cardid WHERE m.tcgp_id IS NOT NULL),
numbered AS (
  SELECT setid, tcgp_id,
         CAST((row_number() OVER (PARTITION BY setid ORDER BY tcgp_id) - 1) // 50 AS INTEGER) AS batch_no
  FROM ids)
SELECT setid, batch_no, string_agg(CAST(tcgp_id AS VARCHAR), ',' ORDER BY tcgp_id) AS ids,
       CAST(count(*) AS INTEGER) AS n
FROM numbered GROUP BY setid, batch_no
