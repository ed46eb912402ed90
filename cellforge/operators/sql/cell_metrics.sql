-- Per called cell: total gene count and number of genes above zero.
WITH drops AS (
    SELECT DISTINCT sample, barcode, indices, data
    FROM droplet_matrix WHERE matrix = 'filtered'
),
genes AS (
    SELECT sample, feature_idx FROM matrix_features
    WHERE matrix = 'filtered' AND modality = 'Gene Expression'
),
long AS (
    SELECT sample, barcode, unnest(indices) AS feature_idx, unnest(data) AS value FROM drops
),
m AS (
    SELECT l.sample, l.barcode, sum(l.value) AS n_count,
           count(*) FILTER (WHERE l.value > 0) AS n_feature
    FROM long l JOIN genes g USING (sample, feature_idx)
    GROUP BY l.sample, l.barcode
)
SELECT c.sample, c.barcode,
       CAST(coalesce(m.n_count, 0) AS DOUBLE) AS n_count,
       CAST(coalesce(m.n_feature, 0) AS BIGINT) AS n_feature
FROM (SELECT DISTINCT sample, barcode FROM drops) c
LEFT JOIN m USING (sample, barcode)
