-- Per sample, each aligned raw gene's count and share in near-empty droplets (0 < total < 100).
WITH m AS (SELECT DISTINCT sample, chemistry FROM sample_manifest),
fn AS (SELECT DISTINCT sample, feature FROM matrix_features WHERE matrix = 'filtered'),
rf AS (
    SELECT f.sample, f.feature_idx, f.feature
    FROM matrix_features f JOIN m USING (sample)
    WHERE f.matrix = 'raw' AND f.modality = 'Gene Expression'
      AND (m.chemistry <> 'FRP' OR EXISTS (SELECT 1 FROM fn WHERE fn.sample = f.sample AND fn.feature = f.feature))
),
raw AS (SELECT DISTINCT sample, barcode, indices, data FROM droplet_matrix WHERE matrix = 'raw'),
rl AS (
    SELECT r.sample, r.barcode, r.feature_idx, r.value
    FROM (SELECT sample, barcode, unnest(indices) AS feature_idx, unnest(data) AS value FROM raw) r
    JOIN rf USING (sample, feature_idx)
),
empt AS (
    SELECT sample, barcode FROM rl GROUP BY sample, barcode HAVING sum(value) > 0 AND sum(value) < 100
),
sc AS (
    SELECT rl.sample, rl.feature_idx, sum(rl.value) AS soup_count
    FROM rl JOIN empt USING (sample, barcode) GROUP BY rl.sample, rl.feature_idx
),
prof AS (
    SELECT f.sample, f.feature_idx, f.feature, CAST(coalesce(sc.soup_count, 0) AS DOUBLE) AS soup_count
    FROM rf f LEFT JOIN sc USING (sample, feature_idx)
    WHERE f.sample IN (SELECT sample FROM raw)
),
profile AS (
    SELECT sample, feature_idx, feature, soup_count,
           CASE WHEN sum(soup_count) OVER (PARTITION BY sample) <> 0
                THEN soup_count / sum(soup_count) OVER (PARTITION BY sample) END AS share
    FROM prof
)
SELECT * FROM profile
