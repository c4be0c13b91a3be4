-- Sales stored under two or more ids: the smallest id stays, the others are repeats.
SELECT cardid, variant, grade, price, sold_date, min(id) AS kept_id, count(DISTINCT id) - 1 AS copies,
       list_sort(list_distinct(list(id)))[2:] AS repeat_ids
FROM graded_sales GROUP BY cardid, variant, grade, price, sold_date
HAVING count(DISTINCT id) > 1
