-- uses: valued_companies
SELECT ticker, current_price, intrinsic_value, margin_of_safety,
    if(intrinsic_value > 0, 0.75 * intrinsic_value, NULL) AS buy_below
FROM valued_companies
