-- uses: ward_at_date, courts
WITH entries AS (
    SELECT nm_ecrou_init, cd_etablissement, cd_quartier_simple, min(date_situ_ugc) AS date_situ_ugc
    FROM ward_at_date
    WHERE cd_quartier_simple IS NOT NULL
    GROUP BY ALL
), outcomes AS (
    SELECT * FROM eligibility_followup_job
    WHERE NOT amenagement_mse
    QUALIFY spell_no = min(spell_no) OVER (PARTITION BY nm_ecrou_init)
)
SELECT
    nm_ecrou_init, (row_number() OVER w)::INT AS episode_no, cd_etablissement, cd_quartier_simple,
    cd_tgi, date_situ_ugc, lead(date_situ_ugc, 1, dt_fin_elig) OVER w AS date_next_situ_ugc,
    qtm_ferme_tacc, dt_dbt_elig, dt_fin_elig, amenagement, dt_dbt_ap, dt_fin_ap, ap
FROM entries
JOIN (SELECT cd_etablissement, min(cd_tgi) AS cd_tgi FROM courts GROUP BY ALL)
    USING (cd_etablissement)
JOIN outcomes USING (nm_ecrou_init)
WHERE dt_dbt_ap IS NULL OR dt_dbt_ap > date_situ_ugc
WINDOW w AS (
    PARTITION BY nm_ecrou_init ORDER BY date_situ_ugc, cd_etablissement, cd_quartier_simple)
