-- Every card and sealed holding flagged as owned, sold or graded.
SELECT 'card' AS kind, CAST(id AS VARCHAR) AS holding, userid, cardid AS item, variant,
       (status < 100 OR status IS NULL) AS owned, coalesce(status >= 100, false) AS sold,
       coalesce(grade <> 'Ungraded', false) AS graded
FROM card_inventory
UNION ALL
SELECT 'sealed', uuid, userid, sealedid, NULL,
       (status < 100 OR status IS NULL), coalesce(status >= 100, false), false
FROM sealed_inventory
