-- Cell table: QC metrics, pass flag and hashtag class (cutoff 30) of listed samples.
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
),
tags AS (
    SELECT sample, feature_idx, feature AS tag FROM matrix_features
    WHERE matrix = 'filtered' AND modality = 'Antibody Capture'
),
pos AS (
    SELECT l.sample, l.barcode, count(*) AS n_positive, min(t.tag) AS any_tag
    FROM long l JOIN tags t USING (sample, feature_idx)
    WHERE l.value > 30
    GROUP BY l.sample, l.barcode
),
calls AS (
    SELECT c.sample, c.barcode, coalesce(p.n_positive, 0) AS n_positive,
           CASE WHEN p.n_positive = 1 THEN p.any_tag END AS positive_tag
    FROM cells c JOIN manifest s ON s.sample = c.sample AND s.antibody_capture
    LEFT JOIN pos p ON p.sample = c.sample AND p.barcode = c.barcode
)
SELECT c.sample, c.barcode, c.n_count, c.n_feature, c.pct_mt, c.qc_pass,
       CASE WHEN k.sample IS NOT NULL THEN
            CASE WHEN k.n_positive = 0 THEN 'Negative' WHEN k.n_positive = 1 THEN 'Singlet' ELSE 'Doublet' END
       END AS hto_class
FROM cells c
JOIN (SELECT DISTINCT sample FROM manifest) s USING (sample)
LEFT JOIN calls k ON k.sample = c.sample AND k.barcode = c.barcode
