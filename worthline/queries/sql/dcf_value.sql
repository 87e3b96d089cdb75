-- uses: valued_companies
SELECT ticker, fiscal_year, growth, enterprise_value, intrinsic_value, reason FROM valued_companies
