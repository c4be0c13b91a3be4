-- One row per card: its whole vendor price map and the block's source day.
SELECT cardid, 'tcgplayer' AS source, tcgplayer.prices AS prices,
       CAST(try_strptime(tcgplayer.updatedAt, '%Y/%m/%d') AS DATE) AS updatedsource
FROM cards
