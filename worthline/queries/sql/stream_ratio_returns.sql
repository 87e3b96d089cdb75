-- uses: bronze_ratios
SELECT response_id, ticker, fmp_fetch_date, pe_ratio, roe, roa FROM bronze_ratios
