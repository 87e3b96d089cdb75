SELECT * FROM (VALUES
    ('profile', 'profile', '', 'company_profile'),
    ('income', 'income-statement', '&limit=1', 'income_statement'),
    ('balance', 'balance-sheet-statement', '&limit=1', 'balance_sheet'),
    ('cashflow', 'cash-flow-statement', '&limit=1', 'cashflow'),
    ('ratios', 'ratios-ttm', '', 'ratios_ttm')
) AS known(endpoint, path, depth, table_name)
