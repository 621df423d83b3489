declared(feed, column_name, kind) AS (
    VALUES ('clientes', 'id_cliente', 'bigint'), ('clientes', 'nome', 'text'),
        ('clientes', 'sexo', 'text'), ('clientes', 'data_nascimento', 'date'),
        ('clientes', 'cidade', 'text'), ('clientes', 'estado', 'text'),
        ('clientes', 'data_cadastro', 'date'),
        ('vendas', 'id_venda', 'bigint'), ('vendas', 'id_cliente', 'bigint'),
        ('vendas', 'data_venda', 'date'), ('vendas', 'produto', 'text'),
        ('vendas', 'quantidade', 'int'), ('vendas', 'valor_total', 'amount'),
        ('suporte', 'id_interacao', 'bigint'), ('suporte', 'id_cliente', 'bigint'),
        ('suporte', 'canal', 'text'), ('suporte', 'tipo_problema', 'text'),
        ('suporte', 'tempo_resolucao', 'int'), ('suporte', 'satisfacao_cliente', 'int')
),
files AS (
    SELECT *,
        nullif(regexp_extract(file_name, '^(clientes|vendas|suporte)'), '') AS feed_by_prefix,
        CASE WHEN file_name LIKE '%.csv' THEN feed_by_prefix END AS feed,
        [line FOR line IN regexp_split_to_array(ltrim(file_text, chr(65279)), '\r?\n')
            IF trim(line, ' ') <> ''] AS lines,
        greatest(len(lines) - 1, 0) AS records
    FROM (
        SELECT false AS rewritten, * FROM landing_files
        UNION ALL SELECT true, * FROM landing_rewrites
    )
),
lines AS (
    SELECT *,
        [trim(field, '"') FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)]
            AS fields
    FROM (
        SELECT rewritten, feed, file_name, arrived_at, unnest(lines) AS line,
            generate_subscripts(lines, 1) - 1 AS record_no
        FROM files
    )
),
headers AS (
    SELECT rewritten, feed, file_name, arrived_at, fields AS header
    FROM lines
    WHERE record_no = 0 AND feed IS NOT NULL
),
cells AS (
    SELECT rewritten, feed, file_name, record_no, column_name,
        len(fields) <> len(header) AS ragged,
        nullif(fields[list_position(header, column_name)], '') AS raw_value,
        trim(raw_value, ' ') AS bare,
        CASE
            WHEN kind = 'text' THEN raw_value
            WHEN kind = 'int' AND regexp_full_match(bare, '[+-]?\d+')
                THEN try_cast(bare AS int)::text
            WHEN kind = 'bigint' AND regexp_full_match(bare, '[+-]?\d+')
                THEN try_cast(bare AS bigint)::text
            WHEN kind = 'date' AND regexp_full_match(bare, '\d{4}-\d\d-\d\d')
                THEN try_cast(bare AS date)::text
            WHEN kind = 'amount' AND regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)')
                THEN try_cast(try_cast(bare AS decimal(30, 2)) AS decimal(10, 2))::text
        END AS value
    FROM lines
    JOIN headers USING (rewritten, feed, file_name)
    JOIN declared USING (feed)
    WHERE record_no > 0
),
records AS (
    SELECT rewritten, feed, file_name, record_no, map(list(column_name), list(value)) AS record
    FROM cells
    GROUP BY rewritten, feed, file_name, record_no
),
parsed_vendas AS (
    SELECT rewritten,
        record['id_venda']::bigint AS id_venda,
        record['id_cliente']::bigint AS id_cliente,
        record['data_venda']::date AS data_venda,
        record['produto'] AS produto,
        record['quantidade']::int AS quantidade,
        record['valor_total']::decimal(10, 2) AS valor_total,
        file_name AS arquivo_origem
    FROM records
    WHERE feed = 'vendas'
)
