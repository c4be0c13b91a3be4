-- Every image to mirror: set symbols and logos, card images and two candidates per sealed product.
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
       'assets/sealed/' || sealedid || '.webp', 2 FROM sealed_products WHERE tcgp_id IS NOT NULL
