-- The synthesis added up per dataset and month.
SELECT id_dataset, date_trunc('month', date_min)::DATE AS month_start, count(*) AS n_records,
    sum(counting.count_min)::BIGINT AS total_min, sum(counting.count_max)::BIGINT AS total_max, count(DISTINCT cd_nom) AS n_taxa
FROM (SELECT id_releve, cd_nom, unnest(countings) AS counting FROM stored_occurrences) JOIN stored_surveys USING (id_releve)
WHERE counting IS NOT NULL
GROUP BY ALL
