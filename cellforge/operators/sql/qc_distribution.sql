-- Quartiles (linear interpolation) of the QC metrics per sample, before and after the template QC.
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
           count(*) FILTER (WHERE l.value > 0) AS n_feature,
           sum(CASE WHEN g.is_mt THEN l.value ELSE 0 END) AS mt
    FROM long l JOIN genes g USING (sample, feature_idx)
    GROUP BY l.sample, l.barcode
),
cells AS (
    SELECT c.sample, c.barcode,
           CAST(coalesce(m.n_count, 0) AS DOUBLE) AS n_count,
           CAST(coalesce(m.n_feature, 0) AS BIGINT) AS n_feature,
           CASE WHEN coalesce(m.n_count, 0) > 0 THEN 100.0 * m.mt / m.n_count END AS pct_mt,
           coalesce(1000 < m.n_count AND m.n_count < 30000
                    AND 250 < m.n_feature AND m.n_feature < 50000
                    AND (CASE WHEN coalesce(m.n_count, 0) > 0 THEN 100.0 * m.mt / m.n_count END) < 25,
                    false) AS qc_pass
    FROM (SELECT DISTINCT sample, barcode FROM drops) c
    LEFT JOIN m USING (sample, barcode)
),
staged AS (
    SELECT sample, 'before' AS stage, n_count, n_feature, pct_mt FROM cells
    UNION ALL
    SELECT sample, 'after' AS stage, n_count, n_feature, pct_mt FROM cells WHERE qc_pass
),
lng AS (
    SELECT sample, stage, 'n_count' AS metric, n_count AS value FROM staged
    UNION ALL SELECT sample, stage, 'n_feature', CAST(n_feature AS DOUBLE) FROM staged
    UNION ALL SELECT sample, stage, 'pct_mt', pct_mt FROM staged
)
SELECT sample, stage, metric, CAST(count(value) AS BIGINT) AS n,
       min(value) AS min,
       quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM lng WHERE value IS NOT NULL
GROUP BY ALL
