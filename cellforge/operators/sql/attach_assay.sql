-- Gene, hashtag and antigen totals of every called cell of listed samples.
WITH manifest AS (
    SELECT DISTINCT sample,
           coalesce(antibody_capture, false) AS antibody_capture,
           coalesce(antigen_capture, false) AS antigen_capture,
           chemistry
    FROM sample_manifest
),
drops AS (
    SELECT DISTINCT sample, barcode, indices, data
    FROM droplet_matrix WHERE matrix = 'filtered' AND sample IN (SELECT sample FROM manifest)
),
long AS (
    SELECT sample, barcode, unnest(indices) AS feature_idx, unnest(data) AS value FROM drops
),
feats AS (
    SELECT sample, feature_idx, modality FROM matrix_features WHERE matrix = 'filtered'
),
tot AS (
    SELECT l.sample, l.barcode,
           sum(CASE WHEN f.modality = 'Gene Expression' THEN l.value ELSE 0 END) AS rna,
           sum(CASE WHEN f.modality = 'Antibody Capture' THEN l.value ELSE 0 END) AS hto,
           count(*) FILTER (WHERE f.modality = 'Antibody Capture' AND l.value > 0) AS hto_n,
           sum(CASE WHEN f.modality = 'Antigen Capture' THEN l.value ELSE 0 END) AS antigen
    FROM long l JOIN feats f USING (sample, feature_idx)
    GROUP BY l.sample, l.barcode
)
SELECT c.sample, c.barcode,
       CAST(coalesce(t.rna, 0) AS DOUBLE) AS rna_count,
       CASE WHEN s.antibody_capture THEN CAST(coalesce(t.hto, 0) AS DOUBLE) END AS hto_count,
       CASE WHEN s.antibody_capture THEN CAST(coalesce(t.hto_n, 0) AS BIGINT) END AS hto_features,
       CASE WHEN s.antigen_capture THEN CAST(coalesce(t.antigen, 0) AS DOUBLE) END AS antigen_count
FROM (SELECT DISTINCT sample, barcode FROM drops) c
JOIN manifest s USING (sample)
LEFT JOIN tot t USING (sample, barcode)
