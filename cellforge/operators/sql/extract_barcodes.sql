-- Barcode and UMI of each valid pair, barcode corrected at one mismatch against the allow list.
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
),
bc AS (
    SELECT read_id, run, sample, substr(seq1, 1, 16) AS barcode_raw, substr(seq1, 17, 10) AS umi FROM pairs
),
obs AS (SELECT DISTINCT barcode_raw FROM bc),
near AS (
    SELECT o.barcode_raw, count(DISTINCT a.barcode) AS n, min(a.barcode) AS barcode
    FROM obs o JOIN barcode_allow_list a
      ON length(a.barcode) = length(o.barcode_raw) AND hamming(a.barcode, o.barcode_raw) = 1
    WHERE o.barcode_raw NOT IN (SELECT barcode FROM barcode_allow_list)
    GROUP BY o.barcode_raw
),
fixed AS (
    SELECT o.barcode_raw,
           CASE WHEN o.barcode_raw IN (SELECT barcode FROM barcode_allow_list) THEN o.barcode_raw
                WHEN nr.n = 1 THEN nr.barcode END AS barcode
    FROM obs o LEFT JOIN near nr USING (barcode_raw)
),
extracted AS (
    SELECT bc.read_id, bc.run, bc.sample, bc.barcode_raw, bc.umi, f.barcode
    FROM bc JOIN fixed f USING (barcode_raw)
)
SELECT read_id, sample, barcode_raw, umi, barcode FROM extracted
