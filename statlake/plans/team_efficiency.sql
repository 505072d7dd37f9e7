-- Efficiency of each team and season in the named table `batting`, with its payroll from `salaries`.
-- Both tables are stacked and grouped once; seasons that only have salaries drop out. Missing stats
-- count as 0. A payroll without any known salary stays NULL. Ratios are exact integer divisions,
-- rounded half away from zero to 4 decimals, and NULL for a zero or unknown divisor.
SELECT
    teamID,
    yearID,
    CAST(paid AS DOUBLE) AS total_payroll,
    at_bats AS AB,
    hits AS H,
    homers AS HR,
    CASE WHEN at_bats <> 0 THEN (hits * 20000 + at_bats) DIV (2 * at_bats) / 10000D END AS BA,
    CASE WHEN at_bats <> 0 THEN (bases * 20000 + at_bats) DIV (2 * at_bats) / 10000D END AS SLG,
    CASE WHEN micros <> 0 THEN
        SIGN(micros) * CAST((homers * 20000000000000000BD + ABS(micros)) DIV (2 * ABS(micros)) AS DOUBLE) / 10000D
    END AS HR_per_Million
FROM (
    SELECT
        teamID,
        yearID,
        SUM(AB) AS at_bats,
        SUM(H) AS hits,
        SUM(HR) AS homers,
        SUM(H) + SUM(doubles) + 2 * SUM(triples) + 3 * SUM(HR) AS bases,
        SUM(pay) AS paid,
        CAST(SUM(pay) * 1000000 AS DECIMAL(38, 0)) AS micros
    FROM (
        SELECT teamID, yearID, TRUE AS played, IFNULL(AB, 0) AS AB, IFNULL(H, 0) AS H,
               IFNULL(doubles, 0) AS doubles, IFNULL(triples, 0) AS triples, IFNULL(HR, 0) AS HR,
               CAST(NULL AS DECIMAL(28, 6)) AS pay
        FROM batting
        UNION ALL
        SELECT teamID, yearID, FALSE, 0, 0, 0, 0, 0, CAST(salary AS DECIMAL(28, 6))
        FROM salaries
        WHERE teamID IS NOT NULL AND yearID IS NOT NULL
    )
    GROUP BY teamID, yearID
    HAVING BOOL_OR(played)
)
ORDER BY yearID, teamID
