-- The value of each quantity that is a finite decimal number.
SELECT DISTINCT value_quantity, try_cast(value_quantity AS DOUBLE) AS number
FROM observation_history
WHERE regexp_full_match(value_quantity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  AND isfinite(try_cast(value_quantity AS DOUBLE))
