-- uses: last_release, first_custody_days, custody_number_chains, unit_rows
SELECT
    r.nm_ecrou_init, dt_leveecr, own.chain_id,
    EXISTS (FROM unit_rows u WHERE u.nm_ecrou_init = r.nm_ecrou_init AND entered <= dt_leveecr)
        AS from_unit,
    (SELECT min(dt_ecrou_initial)
     FROM first_custody_days s JOIN custody_number_chains c ON c.nm_ecrou = s.nm_ecrou_init
     WHERE c.chain_id = own.chain_id AND s.nm_ecrou_init <> r.nm_ecrou_init
       AND dt_ecrou_initial > dt_leveecr AND dt_ecrou_initial <= DATE '2023-10-01') AS dt_retour
FROM (SELECT DISTINCT nm_ecrou_init, dt_leveecr FROM last_release) r
LEFT JOIN custody_number_chains own ON own.nm_ecrou = r.nm_ecrou_init
WHERE dt_leveecr <= DATE '2023-10-01'
