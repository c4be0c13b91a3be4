-- Card variants with two or more distinct mappings, with the vendor ids of all but the first.
WITH m AS (
  SELECT DISTINCT c.setid, p.cardid, p.tcgp_id, p.tcgp_variant, p.pf_variant
  FROM price_map p JOIN cards c ON c.cardid = p.cardid),
r AS (
  SELECT *, row_number() OVER (PARTITION BY setid, cardid, pf_variant
                               ORDER BY tcgp_id NULLS FIRST, tcgp_variant) AS rn,
         count(*) OVER (PARTITION BY setid, cardid, pf_variant) AS n
  FROM m)
SELECT setid, cardid, pf_variant, max(n) AS mappings,
       list(tcgp_id ORDER BY rn) FILTER (WHERE rn > 1) AS extra_products
FROM r WHERE n >= 2 GROUP BY setid, cardid, pf_variant
