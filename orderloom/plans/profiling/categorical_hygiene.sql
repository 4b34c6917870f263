SELECT currency, status, channel, country, count(*) AS n_rows
FROM orders_raw
WHERE list_bool_or([value LIKE ' %' OR value LIKE '% ' FOR value IN [currency, status, channel, country]])
    OR list_bool_or([code <> upper(code) FOR code IN [currency, country]])
GROUP BY ALL
