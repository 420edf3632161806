-- Pairs of bands of one role whose inclusive ranges overlap.
SELECT a.id AS role_id, a.code AS band_a, b.code AS band_b,
       greatest(a.range_start, b.range_start) AS overlap_start,
       least(a.range_end, b.range_end) AS overlap_end
FROM catalog_codes a
JOIN catalog_codes b ON b.catalog = 'allowance_band' AND b.id = a.id AND a.code < b.code
WHERE a.catalog = 'allowance_band'
  AND greatest(a.range_start, b.range_start) <= least(a.range_end, b.range_end)
