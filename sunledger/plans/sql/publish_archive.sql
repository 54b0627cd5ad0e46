WITH source AS (
    SELECT year, month, count(*) AS n, sum(joules_produced) AS joules FROM archived GROUP BY ALL
), target AS (
    SELECT year, month, count(*) AS n, sum(joules_produced) AS joules
    FROM bucket_readings GROUP BY ALL
), shared AS (
    SELECT year, month, count(*) AS n
    FROM (SELECT * FROM archived INTERSECT SELECT * FROM bucket_readings) GROUP BY ALL
)
SELECT year, month,
    CASE
        WHEN target.n IS NULL THEN 'added'
        WHEN source.n IS NULL THEN 'kept'
        WHEN shared.n = source.n AND shared.n = target.n THEN 'unchanged'
        ELSE 'replaced'
    END AS action,
    coalesce(source.n, 0) AS n_source, coalesce(target.n, 0) AS n_before,
    coalesce(source.n, target.n) AS n_after,
    coalesce(source.joules, target.joules)::BIGINT AS joules_after
FROM source FULL JOIN target USING (year, month) LEFT JOIN shared USING (year, month)
