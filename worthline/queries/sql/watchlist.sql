-- uses: ranked_companies
SELECT ticker, (row_number() OVER (ORDER BY overall_rank))::INT AS position, company_name, sector,
    current_price, intrinsic_value, margin_of_safety, quality_score
FROM ranked_companies
WHERE qualifies
QUALIFY position <= 25
