-- Uniquely aligned reads overlapping exons of exactly one gene on the same strand.
WITH uniq AS (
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
)
SELECT run, read_id, feature_id, feature FROM assigned
