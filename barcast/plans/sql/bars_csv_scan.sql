-- The last readable line per symbol and date.
-- uses: price_lines
SELECT symbol, trade_date, open, high, low, close, volume
FROM price_lines
WHERE NOT overlong AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY line_no DESC) = 1
