-- Image links of each url's last successful fetch, with the asset whose path agrees without endings.
WITH manifest AS (
SELECT 'set' AS kind, setid AS owner, imgsymbol AS source_url,
       'assets/sets/' || setid || '/symbol.png' AS target_key, 1 AS preference FROM card_sets
UNION ALL
SELECT 'set', setid, imglogo, 'assets/sets/' || setid || '/logo.png', 1 FROM card_sets
UNION ALL
SELECT 'card', cardid, images.small, 'assets/cards/' || setid || '/' || number || '.webp', 1
FROM cards WHERE images.small IS NOT NULL AND images.large IS NOT NULL
UNION ALL
SELECT 'card', cardid, images.large, 'assets/cards/' || setid || '/' || number || '_hires.webp', 1
FROM cards WHERE images.small IS NOT NULL AND images.large IS NOT NULL
UNION ALL
SELECT 'sealed', sealedid, 'https://product-images.example.test/' || tcgp_id || '.png',
       'assets/sealed/' || sealedid || '.webp', 1 FROM sealed_products WHERE tcgp_id IS NOT NULL
UNION ALL
SELECT 'sealed', sealedid, 'https://product-images.example.test/' || tcgp_id || '.jpg',
       'assets/sealed/' || sealedid || '.webp', 2 FROM sealed_products WHERE tcgp_id IS NOT NULL),
assets AS (
  SELECT regexp_replace(substr(target_key, 8), '(\.(png|jpg|jpeg|webp|avif))+$', '') AS path,
         min({'kind': kind, 'owner': owner}) AS asset
  FROM manifest GROUP BY 1),
current_pages AS (
  SELECT url, html FROM site_pages WHERE html IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY page_id DESC) = 1),
links AS (
  SELECT DISTINCT url, unnest(regexp_extract_all(html, 'https://[^\s"''<>]*\.(?:png|jpg|jpeg|webp|avif)')) AS image_url
  FROM current_pages),
images AS (
  SELECT image_url, list(url ORDER BY url) AS pages,
         regexp_replace(regexp_extract(image_url, '^https://[^/]+/(.*)$', 1), '(\.(png|jpg|jpeg|webp|avif))+$', '') AS path
  FROM links WHERE NOT contains(image_url, '_hires') GROUP BY image_url)
SELECT image_url, pages, asset.kind AS kind, asset.owner AS owner
FROM images LEFT JOIN assets ON assets.path = images.path
