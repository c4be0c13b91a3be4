-- Each set's distinct vendor mappings, joined to the set through the card.
SELECT DISTINCT c.setid, m.cardid, m.tcgp_id, m.tcgp_variant, m.pf_variant
FROM price_map m JOIN cards c ON c.cardid = m.cardid
