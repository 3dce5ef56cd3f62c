-- uses: adjustment_spells
SELECT kind, spell_no, count(*) AS n_spells, count(*) FILTER (spell_no = spell_count) AS n_last
FROM (
    SELECT 'eligibility' AS kind, spell_no, spell_count FROM eligibility_spells
    UNION ALL
    SELECT 'adjustment', spell_no, spell_count FROM adjustment_spells
)
GROUP BY ALL
