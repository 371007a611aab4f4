-- The players and seasons whose highest salary differs between the two sites.
-- uses: salary_sources_union
SELECT
    player, season,
    max(salary) FILTER (site = 'salaries') AS current_site_salary,
    max(salary) FILTER (site = 'payroll') AS older_site_salary,
    current_site_salary - older_site_salary AS difference
FROM salary_sources_union
GROUP BY player, season
HAVING difference <> 0
