-- uses: ward_link_job
WITH thresholds AS (
    SELECT
        *, unnest(['lsc', 'lscd']) AS kind, unnest([dt_dbt_elig_lsc, dt_dbt_elig_lscd]) AS reached
    FROM (
        SELECT * FROM eligibility_followup_job
        WHERE NOT amenagement_mse AND nm_ecrou_init IN (SELECT nm_ecrou_init FROM ward_link_job)
        QUALIFY spell_no = min(spell_no) OVER (PARTITION BY nm_ecrou_init)
    )
), waiting AS (
    SELECT *, year(reached)::INT AS annee, coalesce((
        SELECT max_by(cd_quartier_simple, episode_no) FROM ward_link_job e
        WHERE e.nm_ecrou_init = t.nm_ecrou_init AND date_situ_ugc <= reached), 'none') AS ward
    FROM thresholds t
    WHERE reached IS NOT NULL AND (dt_dbt_ap IS NULL OR dt_dbt_ap >= reached)
)
SELECT
    kind, annee, ward, count(*) AS n_waiting, count(*) FILTER (ap) AS n_adjusted,
    count(*) FILTER (ap AND top_lsc = '1') AS n_lsc, avg(ap::INT) AS rate,
    (SELECT avg(ap::INT) FROM waiting o WHERE o.kind = w.kind AND o.annee = w.annee
        AND o.ward <> w.ward) AS rate_elsewhere,
    median(dt_dbt_ap - reached) FILTER (ap) AS median_days
FROM waiting w
GROUP BY kind, annee, ward
