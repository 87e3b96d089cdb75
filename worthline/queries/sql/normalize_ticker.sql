SELECT spelling, count(*) AS row_count, $ticker(spelling) AS ticker
FROM (SELECT ticker AS spelling FROM company_profile)
GROUP BY spelling
