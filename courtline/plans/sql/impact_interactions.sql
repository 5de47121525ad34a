WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
players AS (SELECT * FROM clean WHERE player_id <> 'TEAM'),
played AS (SELECT * FROM players WHERE NOT coalesce(upper(trim(minutes)) = 'DNP', false)), m AS (SELECT *, coalesce((coalesce(fgm2,0)+coalesce(fgm3,0))::DOUBLE / nullif(coalesce(fga2,0)+coalesce(fga3,0), 0), 0) AS fg, CASE WHEN regexp_matches(trim(minutes), '^([0-9]+):([0-9]{2})(:[0-9]*)?$') THEN CAST(regexp_extract(trim(minutes), '^([0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(trim(minutes), '^[0-9]+:([0-9]{2})', 1) AS DOUBLE) / 60 END AS minutes_dec FROM players)
SELECT game_id, team, player_id, fg * coalesce(pts,0) AS fg_x_pts, fg * coalesce(ast,0) AS fg_x_ast, fg * minutes_dec AS fg_x_min,
  0.5*coalesce(pts,0) + 0.3*coalesce(ast,0) + 2*fg AS impact_score
FROM m
