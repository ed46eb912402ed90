-- Stored counts routed to RNA / HTO / Antigen assays by the sample's capture flags.
WITH m AS (
    SELECT DISTINCT sample, coalesce(antibody_capture, false) AS ab, coalesce(antigen_capture, false) AS ag
    FROM sample_manifest
),
drops AS (SELECT DISTINCT sample, matrix, barcode, indices, data FROM droplet_matrix),
long AS (
    SELECT sample, matrix, barcode, unnest(indices) AS feature_idx, unnest(data) AS value FROM drops
),
x AS (
    SELECT l.sample, l.matrix, l.barcode, l.feature_idx, l.value,
           CASE WHEN f.modality = 'Gene Expression' THEN 'RNA'
                WHEN l.matrix = 'filtered' AND f.modality = 'Antibody Capture' AND m.ab THEN 'HTO'
                WHEN l.matrix = 'filtered' AND f.modality = 'Antigen Capture' AND m.ag THEN 'Antigen'
           END AS assay
    FROM long l
    JOIN m USING (sample)
    JOIN matrix_features f ON f.sample = l.sample AND f.matrix = l.matrix AND f.feature_idx = l.feature_idx
)
SELECT sample, matrix, assay, barcode, feature_idx, value FROM x WHERE assay IS NOT NULL
