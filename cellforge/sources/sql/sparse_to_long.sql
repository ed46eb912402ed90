-- Named triplets of every delivered column; repeated names get '.1', '.2' suffixes.
WITH names AS (
    SELECT sample, matrix, feature_idx,
           CASE WHEN row_number() OVER (PARTITION BY sample, matrix, feature ORDER BY feature_idx) = 1 THEN feature
                ELSE feature || '.' || CAST(row_number() OVER (PARTITION BY sample, matrix, feature ORDER BY feature_idx) - 1 AS VARCHAR)
           END AS uname
    FROM matrix_features
),
drops AS (SELECT DISTINCT sample, matrix, barcode, indices, data FROM droplet_matrix),
long AS (
    SELECT sample, matrix, barcode, unnest(indices) AS feature_idx, unnest(data) AS value FROM drops
)
SELECT l.sample, l.matrix, l.barcode, n.uname AS feature, l.value
FROM long l JOIN names n USING (sample, matrix, feature_idx)
WHERE l.value <> 0
