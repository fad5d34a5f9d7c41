-- Every game header, staged, with its arrival time and whether it fits the widths.
SELECT coalesce(nullif(replace(COLUMNS(* EXCLUDE (landed_at)), chr(39), ' '), ''), 'None'),
       landed_at,
       coalesce(list_max(list_transform([*COLUMNS(* EXCLUDE (landed_at))], lambda v: length(v))), 0) <= 64 AS fits
FROM games
