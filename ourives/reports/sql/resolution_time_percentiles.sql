WITH {{clean_data}},
sorted AS (
    SELECT tipo_problema, canal, count(*) AS n,
        list(tempo_resolucao ORDER BY tempo_resolucao) AS times
    FROM suporte
    WHERE tempo_resolucao >= 0
    GROUP BY ALL
)
SELECT tipo_problema, canal, n AS qtd_chamados,
    times[ceil(50 * n / 100)::bigint] AS p50,
    times[ceil(90 * n / 100)::bigint] AS p90,
    times[ceil(99 * n / 100)::bigint] AS p99,
    times[n] AS max_minutes
FROM sorted
