-- Every card price row dated on the table-wide latest day, for cards of known sets.
SELECT c.setid, h.cardid, h.variant, h.price
FROM price_history h
JOIN cards c ON c.cardid = h.cardid
JOIN card_sets s ON s.setid = c.setid
WHERE h.updatedsource = (SELECT max(updatedsource) FROM price_history)
