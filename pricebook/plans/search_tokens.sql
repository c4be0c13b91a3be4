-- Per card: the long token array of its text fields and the short one of name and number.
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
SELECT cardid,
       list_concat(t_name, t_sub, t_rules, t_att, t_abl, t_hp, t_num, t_artist) AS vector,
       [name, number] AS vector_short
FROM parts
