-- uses: valued_companies
SELECT CASE grouping(s, i) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END
    AS group_level,
    coalesce(s, '(all)') AS sector, coalesce(i, '(all)') AS industry, count(*) AS companies,
    count(margin_of_safety) AS ranked, count(*) FILTER (margin_of_safety >= 0.25) AS undervalued,
    median(margin_of_safety) AS median_margin,
    avg(quality_score) FILTER (margin_of_safety IS NOT NULL) AS mean_quality
FROM (
    SELECT coalesce(sector, '(unknown)') AS s, coalesce(industry, '(unknown)') AS i,
        margin_of_safety,
        quality_score
    FROM valued_companies
)
GROUP BY ROLLUP (s, i)
