-- Per set, the ascending distinct ids of keyword-selected sealed products and a JSON body.
WITH ids AS (
  SELECT setid, list_sort(list_distinct(list(tcgp_id))) AS product_ids
  FROM sealed_products
  WHERE setid IS NOT NULL AND tcgp_id IS NOT NULL
    AND list_has_any(
      list_transform(['pack', 'box', 'case', 'bundle', 'blister', 'elite trainer', 'build', 'battle',
                      'booster', 'collection', 'stadium', 'display', 'code card', 'sleeved'],
                     lambda k: contains(lower(coalesce(name, '')), k)),
      [true])
  GROUP BY setid)
SELECT setid, product_ids,
       '{"setid":' || to_json(setid) || ',"productIds":[' || array_to_string(product_ids, ',') || ']}' AS body
FROM ids
