-- Counts inverted from unclipped residuals at the sample's median depth, rounded half to even.
WITH drops AS (
    SELECT DISTINCT sample, barcode, indices, data FROM droplet_matrix WHERE matrix = 'filtered'
),
genes AS (
    SELECT sample, feature_idx, feature, starts_with(feature, 'MT-') AS is_mt FROM matrix_features
    WHERE matrix = 'filtered' AND modality = 'Gene Expression'
),
long AS (
    SELECT sample, barcode, unnest(indices) AS feature_idx, unnest(data) AS value FROM drops
),
gl AS (
    SELECT l.sample, l.barcode, l.feature_idx, l.value, g.is_mt FROM long l JOIN genes g USING (sample, feature_idx)
),
cells AS (
    SELECT c.sample, c.barcode, coalesce(sum(gl.value), 0) AS n_c,
           CASE WHEN coalesce(sum(gl.value), 0) > 0
                THEN 100.0 * sum(CASE WHEN gl.is_mt THEN gl.value ELSE 0 END) / sum(gl.value) END AS pct_mt
    FROM (SELECT DISTINCT sample, barcode FROM drops) c
    LEFT JOIN gl USING (sample, barcode)
    GROUP BY c.sample, c.barcode
),
ss AS (SELECT sample, count(*) AS n, sum(n_c) AS tot FROM cells GROUP BY sample),
gm AS (
    SELECT gl.sample, gl.feature_idx, any_value(g.feature) AS feature, sum(gl.value) / any_value(ss.tot) AS p_g,
           any_value(ss.n) AS n
    FROM gl JOIN ss USING (sample) JOIN genes g USING (sample, feature_idx)
    GROUP BY gl.sample, gl.feature_idx
    HAVING count(*) FILTER (WHERE gl.value > 0) >= 5
),
grid AS (
    SELECT c.sample, c.barcode, m.feature_idx, m.feature, m.p_g, m.n, c.n_c, c.pct_mt,
           coalesce(gl.value, 0) AS x, c.n_c * m.p_g AS mu
    FROM cells c JOIN gm m USING (sample)
    LEFT JOIN gl ON gl.sample = c.sample AND gl.barcode = c.barcode AND gl.feature_idx = m.feature_idx
),
z AS (
    SELECT *, CASE WHEN mu > 0 THEN (x - mu) / sqrt(mu + mu * mu / 100) ELSE 0 END AS z FROM grid
),
med AS (SELECT sample, quantile_cont(n_c, 0.5) AS m FROM cells GROUP BY sample),
c AS (
    SELECT z.sample, z.barcode, z.feature_idx,
           greatest(round_even(med.m * z.p_g + z.z * sqrt(med.m * z.p_g + (med.m * z.p_g) * (med.m * z.p_g) / 100), 0), 0) AS corrected
    FROM z JOIN med USING (sample) WHERE z.n_c > 0
)
SELECT sample, barcode, feature_idx, corrected, ln(1 + corrected) AS log_corrected
FROM c WHERE corrected > 0
