WITH listed AS (SELECT DISTINCT build, unnest(includes) AS genome FROM db_builds),
bad AS (SELECT DISTINCT build FROM listed l WHERE NOT EXISTS (SELECT 1 FROM genome_catalog c WHERE c.genome = l.genome))
SELECT l.build, c.genome, c.accession, c.label, c.tax_id, c.method
FROM listed l JOIN genome_catalog c USING (genome) WHERE l.build NOT IN (SELECT build FROM bad)
