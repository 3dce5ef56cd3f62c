WITH text_values AS (
    SELECT 'custody_history' AS table_name, column_name, content
    FROM custody_history UNPIVOT INCLUDE NULLS (
        content FOR column_name IN (COLUMNS('^(nm_|cd_|fl_|top_sortie_def|top_evade|top_lsc)')))
    UNION ALL
    SELECT 'sentence_history', column_name, content
    FROM sentence_history UNPIVOT INCLUDE NULLS (
        content FOR column_name IN (COLUMNS('^(tp_|nm_|cd_|qtm_)')))
    UNION ALL
    SELECT 'movements', column_name, content
    FROM movements UNPIVOT INCLUDE NULLS (
        content FOR column_name IN (COLUMNS('^(tp_|nm_|cd_|top_)')))
    UNION ALL
    SELECT 'cells', column_name, content
    FROM cells UNPIVOT INCLUDE NULLS (
        content FOR column_name IN (COLUMNS('^(cd_|lc_|type_|statut_|flag_)')))
), declared AS (
    SELECT 'custody_history' AS table_name, column_name, column_type FROM (DESCRIBE custody_history)
    UNION ALL SELECT 'sentence_history', column_name, column_type FROM (DESCRIBE sentence_history)
    UNION ALL SELECT 'movements', column_name, column_type FROM (DESCRIBE movements)
    UNION ALL SELECT 'cells', column_name, column_type FROM (DESCRIBE cells)
)
SELECT
    table_name, column_name,
    count(v.table_name) AS n_rows,
    n_rows - count(content) AS n_null,
    count(*) FILTER (content IN ('NA', '(ND)', '(NF)', '(NR)')) AS n_placeholder,
    count(*) FILTER (content = '') AS n_empty,
    count(*) FILTER (content LIKE ' %' OR content LIKE '% ') AS n_padded,
    count(DISTINCT content) FILTER (content NOT IN ('NA', '(ND)', '(NF)', '(NR)')) AS n_distinct
FROM declared
LEFT JOIN text_values v USING (table_name, column_name)
WHERE column_type = 'VARCHAR'
GROUP BY table_name, column_name
