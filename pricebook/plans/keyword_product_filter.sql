-- Sealed products whose lower-cased name contains one of the product-type keywords.
SELECT sealedid, tcgp_id, name, setid FROM sealed_products
WHERE list_has_any(
  list_transform(['pack', 'box', 'case', 'bundle', 'blister', 'elite trainer', 'build', 'battle',
                  'booster', 'collection', 'stadium', 'display', 'code card', 'sleeved'],
                 lambda k: contains(lower(coalesce(name, '')), k)),
  [true])
