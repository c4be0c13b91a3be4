-- Whole card records with the set's description and links to the stored images.
SELECT c.* REPLACE (
         nullif(c.hp, '') AS hp, nullif(c.artist, '') AS artist, nullif(c.rarity, '') AS rarity,
         {'small': p.path || '.png', 'large': p.path || '_hires.png',
          'small_webp': p.path || '.webp', 'large_webp': p.path || '_hires.webp'} AS images),
       {'id': c.setid, 'name': CASE WHEN s.setid IS NULL THEN c.setid ELSE s.name END,
        'series': CASE WHEN s.setid IS NULL THEN 'Unknown' ELSE s.series END,
        'printedTotal': CASE WHEN s.setid IS NULL THEN 0 ELSE s.printedtotal END,
        'total': CASE WHEN s.setid IS NULL THEN 0 ELSE s.total END,
        'legalities': coalesce(s.legalities, CAST(MAP {} AS MAP(VARCHAR, VARCHAR))),
        'releaseDate': s.releaseddate, 'updatedAt': s.updatedat,
        'images': {'symbol': CASE WHEN s.setid IS NULL THEN '' ELSE s.imgsymbol END,
                   'logo': CASE WHEN s.setid IS NULL THEN '' ELSE s.imglogo END}} AS set
FROM cards c LEFT JOIN card_sets s ON s.setid = c.setid,
     LATERAL (SELECT 'https://images.example.test/' || c.setid || '/' || c.number AS path) p
