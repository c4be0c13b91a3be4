-- Per page, the first 25 distinct https image links in page order, without '_hires' copies.
WITH found AS (
  SELECT page_id, unnest(urls) AS url, unnest(generate_series(1, len(urls))) AS seen_at
  FROM (SELECT page_id,
               regexp_extract_all(html, 'https://[^ "''<>]*\.(?:png|jpg|jpeg|webp|avif)') AS urls
        FROM pages)),
firsts AS (SELECT page_id, url, min(seen_at) AS seen_at FROM found GROUP BY page_id, url),
ranked AS (
  SELECT page_id, url, row_number() OVER (PARTITION BY page_id ORDER BY seen_at) AS pos
  FROM firsts WHERE NOT contains(url, '_hires'))
SELECT page_id, CAST(pos AS INTEGER) AS pos, url FROM ranked WHERE pos <= 25
