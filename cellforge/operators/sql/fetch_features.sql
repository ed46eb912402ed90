-- Values of the 'ArterialEC' gene group for every called cell, zeros included.
WITH grp AS (SELECT DISTINCT feature FROM gene_sets WHERE set_name = 'ArterialEC'),
gf AS (
    SELECT sample, feature_idx, feature FROM matrix_features
    WHERE matrix = 'filtered' AND modality = 'Gene Expression'
      AND feature IN (SELECT feature FROM grp)
),
drops AS (
    SELECT DISTINCT sample, barcode, indices, data
    FROM droplet_matrix WHERE matrix = 'filtered'
),
long AS (
    SELECT sample, barcode, unnest(indices) AS feature_idx, unnest(data) AS value FROM drops
),
v AS (
    SELECT l.sample, l.barcode, g.feature, sum(l.value) AS value
    FROM long l JOIN gf g USING (sample, feature_idx) GROUP BY ALL
)
SELECT c.sample, c.barcode, n.feature, CAST(coalesce(v.value, 0) AS DOUBLE) AS value
FROM (SELECT DISTINCT sample, barcode FROM drops) c
JOIN (SELECT DISTINCT sample, feature FROM gf) n USING (sample)
LEFT JOIN v ON v.sample = c.sample AND v.barcode = c.barcode AND v.feature = n.feature
