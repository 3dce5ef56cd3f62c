SELECT * FROM (
    SELECT
        nm_ecrou_init,
        unnest(['requested', CASE cd_decision WHEN 'ACCORD' THEN 'granted'
                                              WHEN 'REJET' THEN 'refused' END, 'taken']) AS kind,
        unnest([dt_demande, dt_decision, dt_sortie::DATE]) AS on_date
    FROM (SELECT DISTINCT * FROM leave_requests)
    UNION ALL
    SELECT nm_ecrou_init, 'escort', dt_mouvement_reel::DATE
    FROM (SELECT DISTINCT * FROM movements)
    WHERE tp_source = 'GENESIS' AND upper(trim(cd_type_mouvement)) = 'TMP'
)
WHERE COLUMNS(*) IS NOT NULL
