-- Called cells strictly within the 'Study run' thresholds (25% mito, 1000-30000 counts, 250-50000 genes).
WITH drops AS (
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
           CASE WHEN coalesce(m.n_count, 0) > 0 THEN 100.0 * m.mt / m.n_count END AS pct_mt
    FROM (SELECT DISTINCT sample, barcode FROM drops) c
    LEFT JOIN m USING (sample, barcode)
),
t AS (
    SELECT CAST(json_extract(params_json, '$.filter_options.thresholds.percent_mitochondrial') AS DOUBLE) AS mt_max,
           CAST(json_extract(params_json, '$.filter_options.thresholds.nCount_RNA_lower') AS DOUBLE) AS c_lo,
           CAST(json_extract(params_json, '$.filter_options.thresholds.nCount_RNA_upper') AS DOUBLE) AS c_hi,
           CAST(json_extract(params_json, '$.filter_options.thresholds.nFeature_RNA_lower') AS DOUBLE) AS f_lo,
           CAST(json_extract(params_json, '$.filter_options.thresholds.nFeature_RNA_upper') AS DOUBLE) AS f_hi
    FROM analysis_params
    WHERE json_valid(params_json)
      AND json_extract_string(params_json, '$.analysis_title') = 'Study run'
)
SELECT c.sample, c.barcode, c.n_count, c.n_feature, c.pct_mt
FROM cells c, t
WHERE c.n_count > t.c_lo AND c.n_count < t.c_hi
  AND c.n_feature > t.f_lo AND c.n_feature < t.f_hi
  AND c.pct_mt < t.mt_max
