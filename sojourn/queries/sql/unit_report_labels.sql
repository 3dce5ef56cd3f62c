WITH names AS (
    SELECT
        lc_structure AS lc_sas,
        min(dt_application) AS since,
        array_to_string([
            if(i > 1 AND regexp_matches(lc_structure[i - 1], '[\p{L}\p{Nd}'']'),
               lower(lc_structure[i]), upper(lc_structure[i]))
            FOR i IN generate_series(1, length(lc_structure))], '') AS titled
    FROM structures
    WHERE nm_type_structure = 3729 AND lc_structure IS NOT NULL
    GROUP BY lc_structure
)
SELECT
    lc_sas,
    if(lc_sas LIKE 'SAS %', titled[5:], lc_sas) AS short_name,
    replace(coalesce(titled, ''), 'Sas ', 'SAS du CP de ') AS long_name,
    strftime(since, '%d ')
        || ['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août', 'septembre',
            'octobre', 'novembre', 'décembre'][month(since)]
        || ' ' || year(since) AS since_text,
    '01 octobre 2023' AS as_of_text
FROM names
