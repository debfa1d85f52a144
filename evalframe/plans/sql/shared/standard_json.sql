-- "raw" if it is standard JSON. DuckDB alone would let trailing commas, NaN and Infinity pass
CASE WHEN json_valid(raw)
      AND NOT regexp_matches(regexp_replace(raw, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
     THEN raw END
