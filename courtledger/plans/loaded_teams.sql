SELECT league_id[:1] AS league_id, team_id[:64] AS team_id, min_year[:4] AS min_year, max_year[:4] AS max_year,
       abbreviation[:3] AS abbreviation, nickname[:32] AS nickname, yearfounded[:4] AS yearfounded,
       city[:64] AS city, arena[:64] AS arena, arena_capacity[:8] AS arena_capacity, owner_name[:64] AS owner_name,
       general_manager[:64] AS general_manager, head_coach[:64] AS head_coach,
       league_affiliation[:128] AS league_affiliation
FROM (SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no)), '') FROM teams) filled
QUALIFY row_number() OVER (PARTITION BY filled.team_id[:64] ORDER BY line_no) = 1
