-- Text as a 32-bit integer, cut toward zero; null if it is no plain decimal number.
TRY_CAST(trunc(TRY_CAST(regexp_extract($argument, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE)) AS INTEGER)
