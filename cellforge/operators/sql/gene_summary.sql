-- Per sample and gene: expressing cells, mean and sample variance over all called cells.
WITH drops AS (
    SELECT DISTINCT sample, barcode, indices, data
    FROM droplet_matrix WHERE matrix = 'filtered'
),
n AS (SELECT sample, count(*) AS n FROM drops GROUP BY sample),
genes AS (
    SELECT sample, feature_idx, feature FROM matrix_features
    WHERE matrix = 'filtered' AND modality = 'Gene Expression'
),
long AS (
    SELECT sample, barcode, unnest(indices) AS feature_idx, unnest(data) AS value FROM drops
),
s AS (
    SELECT sample, feature_idx, count(*) FILTER (WHERE value > 0) AS ce,
           sum(value) AS s1, sum(value * value) AS s2
    FROM long GROUP BY sample, feature_idx
)
SELECT g.sample, g.feature_idx, g.feature,
       CAST(coalesce(s.ce, 0) AS BIGINT) AS cells_expressing,
       CASE WHEN n.n > 0 THEN coalesce(s.s1, 0) / n.n END AS mean,
       CASE WHEN n.n >= 2 THEN
            (coalesce(s.s2, 0) - coalesce(s.s1, 0) * coalesce(s.s1, 0) / n.n) / (n.n - 1) END AS variance
FROM genes g
LEFT JOIN s USING (sample, feature_idx)
LEFT JOIN n USING (sample)
