-- Valid read pairs: both mates present once and well formed.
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
),
pairs AS (
    SELECT m1.run, m1.run || '.' || CAST(m1.record_no AS VARCHAR) AS read_id, m1.sample,
           m1.seq AS seq1, m1.qual AS qual1, m2.seq AS seq2, m2.qual AS qual2
    FROM checked m1 JOIN checked m2
      ON m1.run = m2.run AND m1.record_no = m2.record_no AND m1.mate = 1 AND m2.mate = 2
    WHERE m1.problem IS NULL AND m2.problem IS NULL
)
SELECT run, read_id, sample, seq1, qual1, seq2, qual2 FROM pairs
