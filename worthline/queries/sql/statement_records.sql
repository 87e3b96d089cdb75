-- uses: typed_records
SELECT *, v['date'].day AS statement_date,
    if(length(v['fiscalYear'].text) <= 20, v['fiscalYear'].text, NULL) AS fiscal_year,
    if(length(v['period'].text) <= 20, v['period'].text, NULL) AS period,
    if(length(v['reportedCurrency'].text) <= 20, v['reportedCurrency'].text, NULL)
        AS reported_currency
FROM typed_records
