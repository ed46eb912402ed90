-- FASTQ records that cannot enter pairing, with the first reason that applies.
WITH recs AS (
    SELECT DISTINCT sample, file_name, record_no, header, seq, qual,
           regexp_replace(file_name, '_[12]\.fastq\.gz$', '') AS run,
           CAST(regexp_extract(file_name, '_([12])\.fastq\.gz$', 1) AS INTEGER) AS mate
    FROM fastq_records
),
checked AS (
    SELECT *,
           CASE WHEN regexp_extract(header, '^(\S*)', 1) <> '@' || run || '.' || CAST(record_no AS VARCHAR) THEN 'bad_header'
                WHEN length(qual) <> length(seq) THEN 'bad_length'
                WHEN regexp_matches(seq, '[^ACGTN]') THEN 'bad_base'
           END AS problem
    FROM recs
)
SELECT c.file_name, c.record_no, c.run,
       coalesce(c.problem, CASE WHEN o.run IS NULL OR o.problem IS NOT NULL THEN 'unpaired' END) AS reason
FROM checked c
LEFT JOIN checked o ON o.run = c.run AND o.record_no = c.record_no AND o.mate <> c.mate
WHERE c.problem IS NOT NULL OR o.run IS NULL OR o.problem IS NOT NULL
