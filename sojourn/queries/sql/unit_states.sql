-- uses: unit_presence, adjustments_in_force
SELECT p.*, h.* EXCLUDE (id_situ_penit, nm_ecrou_init, cd_etablissement),
    f.* EXCLUDE (id_situ_penit, nm_ecrou_init)
FROM unit_presence p
JOIN distinct_custody h USING (id_situ_penit)
JOIN adjustments_in_force f USING (id_situ_penit)
