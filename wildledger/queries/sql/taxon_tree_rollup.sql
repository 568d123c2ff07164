WITH RECURSIVE lineage(observed, cd_nom) AS (
    SELECT cd_ref, cd_ref FROM observations UNION SELECT observed, cd_sup FROM lineage JOIN taxa USING (cd_nom)
)
SELECT taxa.cd_nom, rang, count(*) FILTER (observed = taxa.cd_nom) AS n_direct, count(*) AS n_total,
    count(DISTINCT observed) AS n_taxa
FROM lineage JOIN taxa USING (cd_nom) JOIN observations ON observations.cd_ref = observed
GROUP BY taxa.cd_nom, rang
