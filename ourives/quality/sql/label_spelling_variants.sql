WITH {{bronze_cells}},
spellings AS (
    SELECT column_name, trim(value, ' ') AS spelling, count(*) AS row_count
    FROM cells
    WHERE column_name IN ('sexo', 'cidade', 'estado', 'produto', 'canal', 'tipo_problema')
      AND value IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    upper(trim(regexp_replace(nfc_normalize(spelling), '[ \t\x{A0}]+', ' ', 'g'), ' ')) AS folded,
    first(spelling) OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, spelling)
        AS preferred
FROM spellings
