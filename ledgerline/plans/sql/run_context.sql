-- The run date's calendar fields with region ids and advisor and collector bucket scales.
SELECT DATE '2026-06-15' AS run_date,
       DATE '2026-06-15' AS week_start,
       DATE '2026-06-21' AS week_end,
       25 AS iso_week,
       DATE '2026-06-01' AS month_start,
       DATE '2026-06-30' AS month_end,
       6 AS month,
       2026 AS year,
       coalesce(list_sort(list(id) FILTER (WHERE catalog = 'region' AND id IS NOT NULL)), []) AS regions,
       coalesce(list_sort(list(CAST(id AS VARCHAR)) FILTER (WHERE catalog = 'bucket' AND code = 'ASESOR' AND id IS NOT NULL)), [])
           AS advisor_scales,
       coalesce(list_sort(list(CAST(id AS VARCHAR)) FILTER (WHERE catalog = 'bucket' AND code = 'GESTOR' AND id IS NOT NULL)), [])
           AS collector_scales
FROM catalog_codes
