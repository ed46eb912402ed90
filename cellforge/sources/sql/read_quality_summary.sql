-- Per FASTQ file and base position: mean Phred+33 quality and share of 'N' bases.
WITH recs AS (SELECT DISTINCT file_name, record_no, seq, qual FROM fastq_records),
pos AS (
    SELECT file_name, seq, qual, unnest(range(1, greatest(length(seq), length(qual)) + 1)) AS pos FROM recs
)
SELECT file_name, CAST(pos AS INTEGER) AS pos,
       CAST(count(*) FILTER (WHERE pos <= length(seq)) AS BIGINT) AS n_bases,
       CAST(count(*) FILTER (WHERE pos <= length(qual)) AS BIGINT) AS n_quals,
       avg(CASE WHEN pos <= length(qual) THEN ascii(substr(qual, pos, 1)) - 33 END) AS mean_quality,
       CASE WHEN count(*) FILTER (WHERE pos <= length(seq)) > 0 THEN
            count(*) FILTER (WHERE pos <= length(seq) AND substr(seq, pos, 1) = 'N')
            / count(*) FILTER (WHERE pos <= length(seq)) END AS n_share
FROM pos GROUP BY file_name, pos
