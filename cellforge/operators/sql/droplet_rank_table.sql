-- Raw droplets' gene totals and ranks per sample (total descending, ties by barcode).
WITH raw AS (
    SELECT DISTINCT sample, barcode, indices, data FROM droplet_matrix WHERE matrix = 'raw'
),
genes AS (
    SELECT sample, feature_idx FROM matrix_features
    WHERE matrix = 'raw' AND modality = 'Gene Expression'
),
long AS (
    SELECT sample, barcode, unnest(indices) AS feature_idx, unnest(data) AS value FROM raw
),
t AS (
    SELECT l.sample, l.barcode, sum(l.value) AS total
    FROM long l JOIN genes g USING (sample, feature_idx) GROUP BY ALL
),
d AS (
    SELECT r.sample, r.barcode, CAST(coalesce(t.total, 0) AS DOUBLE) AS total
    FROM (SELECT DISTINCT sample, barcode FROM raw) r LEFT JOIN t USING (sample, barcode)
),
called AS (SELECT DISTINCT sample, barcode FROM droplet_matrix WHERE matrix = 'filtered')
SELECT d.sample, d.barcode, d.total,
       CAST(row_number() OVER (PARTITION BY d.sample ORDER BY d.total DESC, d.barcode) AS BIGINT) AS rank,
       c.barcode IS NOT NULL AS called
FROM d LEFT JOIN called c USING (sample, barcode)
