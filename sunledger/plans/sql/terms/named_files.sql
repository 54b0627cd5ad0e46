-- Buffer files with what their names say.
SELECT gateway_id, folder, file_name,
    ends_with(file_name, '.json') OR ends_with(file_name, '.json.gz') AS is_poll,
    to_timestamp(TRY_CAST(
        regexp_extract(file_name, '(?:^|_)([0-9]{9,10})\.json(?:\.gz)?$', 1) AS BIGINT
    )) AS poll_time
FROM buffer_files
