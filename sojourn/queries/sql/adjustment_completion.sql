-- uses: adjustment_spells
SELECT
    coalesce(amenagement, 'suspended') AS amenagement,
    year(dt_dbt_ap)::INT AS annee,
    count(*) AS n_spells,
    count(*) FILTER (dt_fin_ap >= dt_leveecr) AS n_completed,
    count(*) FILTER (dt_fin_ap < dt_leveecr AND spell_no < spell_count) AS n_resumed,
    n_spells - n_completed - n_resumed AS n_failed,
    median(dt_fin_ap - dt_dbt_ap)::DOUBLE AS median_days
FROM adjustment_spells
JOIN eligible_files USING (nm_ecrou_init)
GROUP BY 1, 2
