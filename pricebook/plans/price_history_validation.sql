-- Every card price row with the reason it is quarantined, or NULL when it is usable.
SELECT cardid, variant, price, updatedsource, updated,
       CASE WHEN updatedsource IS NULL THEN 'null_date'
            WHEN variant IS NULL THEN 'null_variant'
            WHEN row_number() OVER (PARTITION BY cardid, variant, updatedsource
                                    ORDER BY updated, price NULLS LAST) > 1 THEN 'repeat'
       END AS reason
FROM price_history
