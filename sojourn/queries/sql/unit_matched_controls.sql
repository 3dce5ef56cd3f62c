-- uses: study_cohort
SELECT
    u.nm_ecrou_init, u.ap, c.nm_ecrou_init AS control_file,
    abs(u.qtm_ferme_tacc - c.qtm_ferme_tacc) + abs(u.wait_days - c.wait_days) AS distance,
    c.ap AS control_ap
FROM (SELECT * FROM study_cohort WHERE in_unit) u
LEFT JOIN (SELECT * FROM study_cohort WHERE NOT in_unit) c
    USING (exit_year, quantum_band, first_ward)
QUALIFY row_number() OVER (PARTITION BY u.nm_ecrou_init ORDER BY distance, control_file) = 1
