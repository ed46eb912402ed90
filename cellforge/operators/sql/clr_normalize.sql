-- Centred log-ratio of every hashtag count across the cells of each antibody-capture sample.
WITH ab AS (SELECT DISTINCT sample FROM sample_manifest WHERE antibody_capture),
tags AS (
    SELECT sample, feature_idx, feature FROM matrix_features
    WHERE matrix = 'filtered' AND modality = 'Antibody Capture' AND sample IN (SELECT sample FROM ab)
),
drops AS (
    SELECT DISTINCT sample, barcode, indices, data FROM droplet_matrix
    WHERE matrix = 'filtered' AND sample IN (SELECT sample FROM ab)
),
stored AS (
    SELECT l.sample, l.barcode, t.feature, sum(l.value) AS count
    FROM (SELECT sample, barcode, unnest(indices) AS feature_idx, unnest(data) AS value FROM drops) l
    JOIN tags t USING (sample, feature_idx) GROUP BY ALL
),
grid AS (
    SELECT c.sample, c.barcode, t.feature, CAST(coalesce(s.count, 0) AS DOUBLE) AS count
    FROM (SELECT DISTINCT sample, barcode FROM drops) c
    JOIN (SELECT DISTINCT sample, feature FROM tags) t USING (sample)
    LEFT JOIN stored s ON s.sample = c.sample AND s.barcode = c.barcode AND s.feature = t.feature
),
clr AS (
    SELECT sample, barcode, feature, count,
           ln(1 + count / exp(avg(ln(1 + count)) OVER (PARTITION BY sample, feature))) AS clr
    FROM grid
)
SELECT sample, barcode, feature, count, clr FROM clr
