-- One row per card and key of its vendor price map; a card without a map lists 'unknown'.
SELECT cardid, unnest(map_keys(tcgplayer.prices)) AS variant
FROM cards WHERE tcgplayer IS NOT NULL AND tcgplayer.prices IS NOT NULL
UNION ALL
SELECT cardid, 'unknown' FROM cards WHERE tcgplayer IS NULL OR tcgplayer.prices IS NULL
