WITH listed AS (SELECT DISTINCT build, unnest(includes) AS genome FROM db_builds)
SELECT l.genome, bool_or(c.genome IS NOT NULL) AS in_catalog, CAST(count(DISTINCT l.build) AS BIGINT) AS n_builds
FROM listed l LEFT JOIN genome_catalog c USING (genome) GROUP BY l.genome
