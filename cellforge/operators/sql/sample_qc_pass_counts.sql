-- Called cells and cells passing the template QC per listed sample.
WITH manifest AS (
    SELECT DISTINCT sample,
           coalesce(antibody_capture, false) AS antibody_capture,
           coalesce(antigen_capture, false) AS antigen_capture,
           chemistry
    FROM sample_manifest
),
drops AS (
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
)
SELECT s.sample,
       CAST(count(c.barcode) AS BIGINT) AS cells,
       CAST(count(c.barcode) FILTER (WHERE c.qc_pass) AS BIGINT) AS passing
FROM (SELECT DISTINCT sample FROM manifest) s
LEFT JOIN cells c USING (sample)
GROUP BY s.sample
