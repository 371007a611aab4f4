-- The default player's salary versions.
-- uses: dim_salary
SELECT * EXCLUDE (salary_sk) FROM dim_salary WHERE player = 'Tavlo Quenmarrick'
