-- One row per card and price-map entry: the market price and the vendor block's source day.
SELECT cardid, e.key AS variant, e.value.market AS price,
       CAST(try_strptime(tcgplayer.updatedAt, '%Y/%m/%d') AS DATE) AS updatedsource
FROM (SELECT cardid, tcgplayer, unnest(map_entries(tcgplayer.prices)) AS e
      FROM cards WHERE tcgplayer.prices IS NOT NULL)
