-- uses: person_days, sentence_states, custody_adjustments
SELECT
    d.nm_ecrou_init, d.cd_etablissement, on_date, cd_categ_admin,
    cd_cp_redr IN ('CO', 'CP') AND dt_libe_prev BETWEEN on_date AND on_date + INTERVAL 2 YEAR
        AND NOT in_unit AND amenagement IS NULL AS candidate,
    EXISTS (
        FROM unit_rows u WHERE u.nm_ecrou_init = d.nm_ecrou_init
            AND entered > on_date AND entered <= on_date + INTERVAL 1 MONTH) AS enters
FROM person_days d
JOIN distinct_custody USING (id_situ_penit)
JOIN custody_adjustments USING (id_situ_penit)
LEFT JOIN sentence_states s ON s.nm_ecrou_init = d.nm_ecrou_init AND dt_situ_penale <= on_date
WHERE day(on_date) = 1
QUALIFY row_number() OVER (
    PARTITION BY d.nm_ecrou_init, on_date ORDER BY dt_situ_penale DESC, id_situ_penale DESC) = 1
