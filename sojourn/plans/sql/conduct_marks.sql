-- uses: housed_days, cell_categories
WITH versions AS (
    SELECT
        id_ugc, date_debut, cd_categ_admin_place,
        lead(date_debut) OVER (PARTITION BY id_ugc ORDER BY date_debut, id_ugc_histo) AS replaced
    FROM cell_categories
)
SELECT * FROM (
    SELECT d.nm_ecrou_init, 'discipline' AS kind, on_date AS dt_marque
    FROM housed_days d
    JOIN distinct_custody USING (id_situ_penit)
    JOIN versions ON id_ugc = id_ugc_ref
    WHERE cd_categ_admin_place = 'DISC' AND on_date >= date_debut AND (on_date >= replaced) IS NOT TRUE
    UNION
    SELECT nm_ecrou_init, 'escape', dt_debut_situ_penit::DATE FROM custody_history WHERE top_evade = '1'
    UNION
    SELECT nm_ecrou_init, 'no_return', dt_sortie::DATE FROM leave_requests WHERE dt_retour IS NULL
)
WHERE nm_ecrou_init IS NOT NULL AND dt_marque IS NOT NULL
