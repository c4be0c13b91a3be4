-- The greatest non-NULL source day of the card price history.
SELECT max(updatedsource) AS latest_day FROM price_history
