-- Raw gene features kept after aligning FRP raw feature lists to the filtered ones.
WITH m AS (SELECT DISTINCT sample, chemistry FROM sample_manifest),
fn AS (SELECT DISTINCT sample, feature FROM matrix_features WHERE matrix = 'filtered')
SELECT r.sample, r.feature_idx, r.feature_id, r.feature
FROM matrix_features r JOIN m USING (sample)
WHERE r.matrix = 'raw' AND r.modality = 'Gene Expression'
  AND (m.chemistry <> 'FRP'
       OR EXISTS (SELECT 1 FROM fn WHERE fn.sample = r.sample AND fn.feature = r.feature))
