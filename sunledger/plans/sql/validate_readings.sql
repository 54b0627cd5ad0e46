SELECT gateway_id, batch_time, count(*) AS n_rows, count(*) FILTER (faults <> '') AS n_invalid,
    coalesce(array_to_string(list_sort(list_distinct(flatten(
        list(string_split(faults, ',')) FILTER (faults <> '')
    ))), ','), '') AS faults,
    n_invalid = 0 AS accepted
FROM judged_staged
GROUP BY gateway_id, batch_time
