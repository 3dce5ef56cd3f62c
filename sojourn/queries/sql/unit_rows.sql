-- uses: unit_presence
SELECT id_situ_penit, nm_ecrou_init, dt_debut_situ_penit::DATE AS entered
FROM distinct_custody
WHERE id_situ_penit IN (SELECT id_situ_penit FROM unit_presence) OR cd_categ_admin LIKE 'SAS%'
