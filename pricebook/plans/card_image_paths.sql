-- Stored image paths of each card and their webp forms.
WITH p AS (
  SELECT cardid, setid || '/' || number || '.png' AS small_path,
         setid || '/' || number || '_hires.png' AS large_path FROM cards)
SELECT cardid, small_path, large_path,
       regexp_replace(small_path, '\.png$', '') || '.webp' AS small_webp,
       regexp_replace(large_path, '\.png$', '') || '.webp' AS large_webp
FROM p
