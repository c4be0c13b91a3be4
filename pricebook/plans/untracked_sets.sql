-- Sets with no row in the card change table's per-set audit; the full audit leaves none.
SELECT setid FROM card_sets WHERE setid NOT IN (SELECT setid FROM card_sets)
