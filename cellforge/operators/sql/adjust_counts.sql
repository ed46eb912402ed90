-- Called cells' gene counts with rho = 0.1 of each cell's total removed, capped by soup shares.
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
),
b AS (SELECT sample, feature, coalesce(sum(share), 0) AS b FROM profile GROUP BY sample, feature),
rho AS (SELECT DISTINCT sample, 0.1 AS rho FROM profile),
cd AS (SELECT DISTINCT sample, barcode, indices, data FROM droplet_matrix WHERE matrix = 'filtered'),
genes AS (
    SELECT sample, feature_idx, feature FROM matrix_features
    WHERE matrix = 'filtered' AND modality = 'Gene Expression'
),
x AS (
    SELECT l.sample, l.barcode, l.feature_idx, g.feature, l.value
    FROM (SELECT sample, barcode, unnest(indices) AS feature_idx, unnest(data) AS value FROM cd) l
    JOIN genes g USING (sample, feature_idx)
),
rows AS (
    SELECT x.*, coalesce(b.b, 0) AS b, rho.rho,
           rho.rho * sum(x.value) OVER (PARTITION BY x.sample, x.barcode) AS target
    FROM x LEFT JOIN b USING (sample, feature) LEFT JOIN rho USING (sample)
),
lv AS (
    SELECT sample, barcode, value / b AS t, sum(value) AS x_eq, sum(b) AS b_eq, any_value(target) AS target
    FROM rows WHERE b > 0 GROUP BY sample, barcode, value / b
),
lv2 AS (
    SELECT *,
           sum(x_eq) OVER (PARTITION BY sample, barcode ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x_le,
           sum(b_eq) OVER (PARTITION BY sample, barcode ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b_le,
           sum(b_eq) OVER (PARTITION BY sample, barcode) AS b_all
    FROM lv
),
water AS (
    SELECT sample, barcode,
           arg_min((target - (x_le - x_eq)) / (b_all - b_le + b_eq), t) AS L
    FROM lv2 WHERE x_le + t * (b_all - b_le) >= target
    GROUP BY sample, barcode
)
SELECT r.sample, r.barcode, r.feature_idx, r.value,
       greatest(r.value - CASE WHEN r.rho IS NULL OR r.b <= 0 THEN 0
                               WHEN w.L IS NULL THEN r.value
                               ELSE least(r.value, w.L * r.b) END, 0) AS adjusted
FROM rows r LEFT JOIN water w USING (sample, barcode)
