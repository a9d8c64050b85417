SELECT "partition", "offset",
       CASE WHEN is_null THEN 'null' WHEN length(text) = 0 THEN 'empty' WHEN NOT is_json THEN 'not_json'
            WHEN NOT is_object THEN 'not_object' ELSE 'bad_field' END AS reason,
       text
FROM messages
WHERE is_null OR length(text) = 0 OR NOT is_json OR NOT is_object OR bad_field
