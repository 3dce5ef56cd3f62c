-- uses: dated_custody, custody_adjustments, eligible_files
WITH kept AS (
    SELECT
        d.nm_ecrou_init, dt_leveecr, state_date, amenagement, top_lsc, dt_debut_exec, dt_suspsl,
        id_ugc_ref, min(id_situ_penit) AS id_situ_penit
    FROM dated_custody d
    JOIN custody_adjustments USING (id_situ_penit)
    JOIN eligible_files e ON e.nm_ecrou_init = d.nm_ecrou_init
    GROUP BY ALL
), numbered AS (
    SELECT
        *,
        (row_number() OVER w)::INT AS state_no,
        (amenagement IS NOT NULL AND state_date < dt_debut_exec
         AND dt_debut_exec <= lead(state_date, 1, 'infinity'::DATE) OVER w) IS TRUE AS begins
    FROM kept
    WINDOW w AS (PARTITION BY nm_ecrou_init ORDER BY state_date, id_situ_penit)
), begun AS (
    SELECT * REPLACE (
        if(begins, dt_debut_exec, state_date) AS state_date,
        if(begins, NULL, amenagement) AS amenagement)
    FROM numbered
), tested AS (
    SELECT
        *,
        (amenagement IS NOT NULL AND year(dt_suspsl) > 1900 AND state_date <= dt_suspsl
         AND dt_suspsl <= lead(state_date, 1, 'infinity'::DATE) OVER w) IS TRUE AS stops
    FROM begun
    WINDOW w AS (PARTITION BY nm_ecrou_init ORDER BY state_no)
)
SELECT
    nm_ecrou_init, state_no, id_situ_penit,
    if(stops, dt_suspsl, state_date) AS dt_situ_penit,
    lead(if(stops, dt_suspsl, state_date), 1, dt_leveecr)
        OVER (PARTITION BY nm_ecrou_init ORDER BY state_no) AS dt_next_situ_penit,
    if(stops, NULL, t.amenagement) AS amenagement,
    t.amenagement IS NOT NULL AS indic_amenagement,
    top_lsc, id_ugc_ref
FROM tested t
