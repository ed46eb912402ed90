-- Molecule total and distinct rank of every barcode (total descending, ties by barcode).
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
),
uniq AS (
    SELECT run, read_id, any_value(chrom) AS chrom, any_value(strand) AS strand,
           any_value(start) AS start, any_value(stop) AS stop
    FROM read_alignments GROUP BY run, read_id HAVING count(*) = 1
),
hit AS (
    SELECT u.run, u.read_id, count(DISTINCT a.feature_id) AS n, min(a.feature_id) AS feature_id
    FROM uniq u JOIN gene_annotation a
      ON a.chrom = u.chrom AND a.strand = u.strand AND u.start < a.stop AND a.start < u.stop
    GROUP BY u.run, u.read_id
),
assigned AS (
    SELECT h.run, h.read_id, h.feature_id, nm.feature
    FROM hit h JOIN (SELECT DISTINCT feature_id, feature FROM gene_annotation) nm USING (feature_id)
    WHERE h.n = 1
),
counted AS (
    SELECT e.sample, e.barcode, g.feature_id, e.umi, e.read_id
    FROM extracted e JOIN assigned g ON g.run = e.run AND g.read_id = e.read_id
    WHERE e.barcode IS NOT NULL AND NOT contains(e.umi, 'N')
),
per_umi AS (
    SELECT sample, barcode, feature_id, umi, count(*) AS reads FROM counted GROUP BY ALL
),
absorbed AS (
    SELECT DISTINCT a.sample, a.barcode, a.feature_id, a.umi
    FROM per_umi a JOIN per_umi b
      ON a.sample = b.sample AND a.barcode = b.barcode AND a.feature_id = b.feature_id
     AND length(a.umi) = length(b.umi) AND hamming(a.umi, b.umi) = 1 AND b.reads > a.reads
),
molecules AS (
    SELECT p.sample, p.barcode, p.feature_id,
           CAST(count(*) FILTER (WHERE x.umi IS NULL) AS BIGINT) AS umis,
           CAST(sum(p.reads) AS BIGINT) AS reads
    FROM per_umi p LEFT JOIN absorbed x USING (sample, barcode, feature_id, umi)
    GROUP BY p.sample, p.barcode, p.feature_id
),
totals AS (
    SELECT sample, barcode, CAST(sum(umis) AS BIGINT) AS total FROM molecules GROUP BY ALL
)
SELECT sample, barcode,
       CAST(row_number() OVER (PARTITION BY sample ORDER BY total DESC, barcode) AS BIGINT) AS rank, total
FROM totals WHERE total > 0
