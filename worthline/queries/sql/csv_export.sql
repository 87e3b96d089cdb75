SELECT * FROM company_profile
