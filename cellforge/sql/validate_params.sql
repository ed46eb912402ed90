-- Stored run configurations: usable or not, with the values a run would take.
WITH p AS (
    SELECT config_id, params_json, json_valid(params_json) AS ok_json FROM analysis_params
),
t AS (
    SELECT config_id, ok_json,
           CASE WHEN ok_json THEN json_type(params_json, '$.filter_options.thresholds.percent_mitochondrial') END AS t_mt,
           CASE WHEN ok_json THEN json_type(params_json, '$.filter_options.thresholds.nCount_RNA_lower') END AS t_cl,
           CASE WHEN ok_json THEN json_type(params_json, '$.filter_options.thresholds.nCount_RNA_upper') END AS t_cu,
           CASE WHEN ok_json THEN json_type(params_json, '$.filter_options.thresholds.nFeature_RNA_lower') END AS t_fl,
           CASE WHEN ok_json THEN json_type(params_json, '$.filter_options.thresholds.nFeature_RNA_upper') END AS t_fu,
           CASE WHEN ok_json THEN json_type(params_json, '$.dimensional_reduction_settings.PCA_component_count') END AS t_pca,
           CASE WHEN ok_json THEN TRY_CAST(json_extract(params_json, '$.filter_options.thresholds.percent_mitochondrial') AS DOUBLE) END AS mt,
           CASE WHEN ok_json THEN TRY_CAST(json_extract(params_json, '$.filter_options.thresholds.nCount_RNA_lower') AS DOUBLE) END AS cl,
           CASE WHEN ok_json THEN TRY_CAST(json_extract(params_json, '$.filter_options.thresholds.nCount_RNA_upper') AS DOUBLE) END AS cu,
           CASE WHEN ok_json THEN TRY_CAST(json_extract(params_json, '$.filter_options.thresholds.nFeature_RNA_lower') AS DOUBLE) END AS fl,
           CASE WHEN ok_json THEN TRY_CAST(json_extract(params_json, '$.filter_options.thresholds.nFeature_RNA_upper') AS DOUBLE) END AS fu,
           CASE WHEN ok_json THEN TRY_CAST(json_extract(params_json, '$.dimensional_reduction_settings.PCA_component_count') AS DOUBLE) END AS pca,
           CASE WHEN ok_json THEN coalesce(TRY_CAST(json_extract(params_json, '$.merge_samples') AS BOOLEAN), false) END AS merge_samples,
           CASE WHEN ok_json THEN coalesce(TRY_CAST(json_extract(params_json, '$.filter_options.regress_mitochondrial') AS BOOLEAN), false) END AS regress
    FROM p
),
v AS (
    SELECT *,
           coalesce(ok_json
             AND t_mt IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND t_cl IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND t_cu IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND t_fl IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND t_fu IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND cl < cu AND fl < fu
             AND t_pca IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND pca > 0 AND pca = floor(pca), false) AS valid
    FROM t
)
SELECT config_id, valid,
       CASE WHEN valid THEN merge_samples END AS merge_samples,
       CASE WHEN valid THEN regress END AS regress_mitochondrial,
       CASE WHEN valid THEN mt END AS pct_mt_max,
       CASE WHEN valid THEN cl END AS n_count_lower,
       CASE WHEN valid THEN cu END AS n_count_upper,
       CASE WHEN valid THEN fl END AS n_feature_lower,
       CASE WHEN valid THEN fu END AS n_feature_upper,
       CASE WHEN valid THEN CAST(pca AS INTEGER) END AS pca_components,
       CASE WHEN NOT valid THEN
            CASE WHEN NOT ok_json THEN 'not valid JSON' ELSE
            concat_ws('; ',
                CASE WHEN coalesce(t_mt NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true) THEN 'threshold percent_mitochondrial missing or not a number' END,
                CASE WHEN coalesce(t_cl NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true) THEN 'threshold nCount_RNA_lower missing or not a number' END,
                CASE WHEN coalesce(t_cu NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true) THEN 'threshold nCount_RNA_upper missing or not a number' END,
                CASE WHEN coalesce(t_fl NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true) THEN 'threshold nFeature_RNA_lower missing or not a number' END,
                CASE WHEN coalesce(t_fu NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true) THEN 'threshold nFeature_RNA_upper missing or not a number' END,
                CASE WHEN coalesce(cl >= cu, false) THEN 'nCount_RNA_lower is not below nCount_RNA_upper' END,
                CASE WHEN coalesce(fl >= fu, false) THEN 'nFeature_RNA_lower is not below nFeature_RNA_upper' END,
                CASE WHEN NOT coalesce(t_pca IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND pca > 0 AND pca = floor(pca), false)
                     THEN 'PCA_component_count is not a positive whole number' END)
            END
       END AS error
FROM v
