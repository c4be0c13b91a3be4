-- Each card with its set's description, or a stand-in when the set is not in the set table.
SELECT c.cardid, split_part(c.cardid, '-', 1) AS set_id,
       CASE WHEN s.setid IS NULL THEN split_part(c.cardid, '-', 1) ELSE s.name END AS set_name,
       CASE WHEN s.setid IS NULL THEN 'Unknown' ELSE s.series END AS set_series,
       CASE WHEN s.setid IS NULL THEN 0 ELSE s.printedtotal END AS set_printedtotal,
       CASE WHEN s.setid IS NULL THEN 0 ELSE s.total END AS set_total,
       s.releaseddate AS set_releaseddate
FROM cards c LEFT JOIN card_sets s ON s.setid = split_part(c.cardid, '-', 1)
