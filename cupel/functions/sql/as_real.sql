-- Text as a floating-point number, or null.
TRY_CAST(trim($argument) AS DOUBLE)
