-- Sets newest first (unknown dates first), then by id descending and setid, with a rank.
SELECT setid, releaseddate,
       CAST(row_number() OVER (ORDER BY releaseddate DESC NULLS FIRST, id DESC NULLS FIRST, setid) AS INTEGER) AS rank
FROM card_sets
