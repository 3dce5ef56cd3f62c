WITH RECURSIVE pairs AS (
    SELECT nm_ecrou_init AS a, nm_ecrou_courant AS b FROM custody_history
    UNION
    SELECT nm_ecrou_courant, nm_ecrou_init FROM custody_history
), smallest_seen (nm_ecrou, chain_id) USING KEY (nm_ecrou) AS (
    SELECT DISTINCT a, a FROM pairs WHERE a NOT IN ('', 'NA', '(ND)', '(NF)', '(NR)')
    UNION ALL
    SELECT known.nm_ecrou, min(changed.chain_id)
    FROM smallest_seen changed
    JOIN pairs ON a = changed.nm_ecrou
    JOIN recurring.smallest_seen known ON known.nm_ecrou = b
    WHERE changed.chain_id < known.chain_id
    GROUP BY known.nm_ecrou
)
SELECT nm_ecrou, chain_id, count(*) OVER w AS n_numbers, count(*) FILTER (is_file) OVER w AS n_files
FROM (
    SELECT *, nm_ecrou IN (SELECT nm_ecrou_init FROM custody_history) AS is_file FROM smallest_seen
)
WINDOW w AS (PARTITION BY chain_id)
