-- uses: followup_durations
SELECT *, coalesce(lag(n_files) OVER (ORDER BY stage_no) - n_files, 0) AS n_lost
FROM (
    SELECT 1 AS stage_no, 'source' AS stage, count(DISTINCT nm_ecrou_init) AS n_files
    FROM sentence_history WHERE tp_source = 'GENESIS'
    UNION ALL SELECT 2, 'usable', count(DISTINCT nm_ecrou_init) FROM sentence_states
    UNION ALL SELECT 3, 'linked', count(DISTINCT nm_ecrou_init) FROM sentence_states_linked
    UNION ALL SELECT 4, 'eligible', count(DISTINCT nm_ecrou_init) FROM eligibility_spells
    UNION ALL SELECT 5, 'selected', count(DISTINCT nm_ecrou_init) FROM eligible_files
    UNION ALL SELECT 6, 'followed', count(DISTINCT nm_ecrou_init) FROM eligibility_followup_job
    UNION ALL SELECT 7, 'sample', count(DISTINCT nm_ecrou_init) FROM followup_durations
)
