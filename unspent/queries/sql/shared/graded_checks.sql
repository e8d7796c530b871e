SELECT model, split_part(name, ' ', 1) AS column_name, split_part(name, ' ', 2) AS check_name,
       failures, if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT model, unnest(map_keys(found)) AS name, unnest(map_values(found)) AS failures
      FROM findings)
