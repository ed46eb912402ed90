-- Listed samples checked against delivered matrices: flags, barcode counts and status.
WITH m AS (
    SELECT sample, file_path, chemistry,
           coalesce(antibody_capture, false) AS antibody_capture,
           coalesce(antigen_capture, false) AS antigen_capture
    FROM sample_manifest
),
s AS (
    SELECT sample, count(DISTINCT (file_path, chemistry, antibody_capture, antigen_capture)) AS versions,
           min(chemistry) AS chemistry, bool_or(antibody_capture) AS antibody_capture,
           bool_or(antigen_capture) AS antigen_capture
    FROM m GROUP BY sample
),
d AS (
    SELECT sample,
           count(DISTINCT barcode) FILTER (WHERE matrix = 'filtered') AS filtered_cells,
           count(DISTINCT barcode) FILTER (WHERE matrix = 'raw') AS raw_barcodes
    FROM droplet_matrix GROUP BY sample
)
SELECT s.sample, s.chemistry, s.antibody_capture, s.antigen_capture,
       CAST(coalesce(d.filtered_cells, 0) AS BIGINT) AS filtered_cells,
       CAST(coalesce(d.raw_barcodes, 0) AS BIGINT) AS raw_barcodes,
       CASE WHEN s.versions > 1 THEN 'conflict'
            WHEN coalesce(d.filtered_cells, 0) = 0 THEN 'no_filtered'
            WHEN coalesce(d.raw_barcodes, 0) = 0 THEN 'no_raw'
            ELSE 'ok' END AS status
FROM s LEFT JOIN d USING (sample)
