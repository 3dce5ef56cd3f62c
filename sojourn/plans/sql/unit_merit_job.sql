-- uses: monthly_candidates, conduct_marks
WITH judged AS (
    SELECT
        kind, cd_etablissement, on_date, enters,
        EXISTS (
            FROM conduct_marks m WHERE m.nm_ecrou_init = c.nm_ecrou_init
                AND kinds.kind IN (m.kind, 'any') AND on_date - dt_marque BETWEEN 1 AND 365) AS marked
    FROM monthly_candidates c, (VALUES ('discipline'), ('escape'), ('no_return'), ('any')) kinds (kind)
    WHERE candidate
), strata AS (
    SELECT
        kind, year(on_date)::INT AS annee, count(*) AS n,
        count(*) FILTER (marked AND enters) AS a, count(*) FILTER (marked AND NOT enters) AS b,
        count(*) FILTER (NOT marked AND enters) AS c, count(*) FILTER (NOT marked AND NOT enters) AS d
    FROM judged
    GROUP BY kind, cd_etablissement, on_date
)
SELECT
    kind, annee, sum(a + b)::BIGINT AS n_marked, sum(c + d)::BIGINT AS n_clear,
    sum(a)::BIGINT AS admitted_marked, sum(c)::BIGINT AS admitted_clear,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio
FROM strata
GROUP BY kind, annee
