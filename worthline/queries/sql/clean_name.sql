SELECT spelling, count(*) AS row_count, $text(spelling) AS company_name
FROM (SELECT company_name AS spelling FROM company_profile)
GROUP BY spelling
