-- The cosine of every two cards over the weights of their search tokens; the ten best per card.
WITH parts AS (
  SELECT cardid, name, number,
         CASE WHEN name IS NOT NULL AND name <> '' THEN [name] ELSE [] END AS t_name,
         coalesce(subtypes, []) AS t_sub,
         coalesce(rules, []) AS t_rules,
         flatten(list_transform(coalesce(attacks, []), lambda a: [
           coalesce(json_extract_string(a, '$.name'), ''),
           coalesce(json_extract_string(a, '$.damage'), ''),
           coalesce(json_extract_string(a, '$.text'), '')])) AS t_att,
         flatten(list_transform(coalesce(abilities, []), lambda a: [
           coalesce(json_extract_string(a, '$.name'), ''),
           coalesce(json_extract_string(a, '$.text'), '')])) AS t_abl,
         CASE WHEN hp IS NOT NULL AND hp <> '' THEN [hp] ELSE [] END AS t_hp,
         CASE WHEN number IS NOT NULL AND number <> '' THEN [number] ELSE [] END AS t_num,
         CASE WHEN artist IS NOT NULL AND artist <> '' THEN [artist] ELSE [] END AS t_artist
  FROM cards)
, card_terms AS (
  SELECT cardid, unnest(list_concat(t_name, t_sub, t_rules, t_att, t_abl, t_hp, t_num, t_artist)) AS term
  FROM parts),
term_counts AS (SELECT cardid, term, count(*) AS tf FROM card_terms GROUP BY cardid, term),
doc_counts AS (SELECT term, count(*) AS df FROM term_counts GROUP BY term),
weighted AS (
SELECT t.cardid, t.term, t.tf, d.df,
       t.tf * ln(((SELECT count(*) FROM cards) + 1.0) / (d.df + 1.0)) AS weight
FROM term_counts t JOIN doc_counts d ON d.term = t.term),
lengths AS (SELECT cardid, sqrt(sum(weight * weight)) AS length FROM weighted GROUP BY cardid),
pairs AS (
  SELECT a.cardid, b.cardid AS similar_cardid, sum(a.weight * b.weight) AS dot
  FROM weighted a JOIN weighted b ON a.term = b.term AND a.cardid <> b.cardid GROUP BY ALL),
alike AS (
  SELECT p.cardid, p.similar_cardid, round(dot / (a.length * b.length), 6) AS similarity
  FROM pairs p JOIN lengths a ON a.cardid = p.cardid JOIN lengths b ON b.cardid = p.similar_cardid
  WHERE a.length > 0 AND b.length > 0)
SELECT cardid, row_number() OVER (PARTITION BY cardid ORDER BY similarity DESC, similar_cardid) AS rank, similar_cardid, similarity
FROM alike WHERE similarity > 0
QUALIFY rank <= 10
