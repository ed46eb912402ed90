-- Per called cell: 100 x share of gene counts in genes named 'MT-*' (case-sensitive).
WITH drops AS (
    SELECT DISTINCT sample, barcode, indices, data
    FROM droplet_matrix WHERE matrix = 'filtered'
),
genes AS (
    SELECT sample, feature_idx, starts_with(feature, 'MT-') AS is_mt FROM matrix_features
    WHERE matrix = 'filtered' AND modality = 'Gene Expression'
),
long AS (
    SELECT sample, barcode, unnest(indices) AS feature_idx, unnest(data) AS value FROM drops
),
m AS (
    SELECT l.sample, l.barcode, sum(l.value) AS n_count,
           sum(CASE WHEN g.is_mt THEN l.value ELSE 0 END) AS mt
    FROM long l JOIN genes g USING (sample, feature_idx)
    GROUP BY l.sample, l.barcode
)
SELECT c.sample, c.barcode,
       CASE WHEN coalesce(m.n_count, 0) > 0 THEN 100.0 * m.mt / m.n_count END AS pct_mt
FROM (SELECT DISTINCT sample, barcode FROM drops) c
LEFT JOIN m USING (sample, barcode)
