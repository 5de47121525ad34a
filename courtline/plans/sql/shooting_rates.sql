WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
players AS (SELECT * FROM clean WHERE player_id <> 'TEAM'),
played AS (SELECT * FROM players WHERE NOT coalesce(upper(trim(minutes)) = 'DNP', false)), m AS (SELECT *, CASE WHEN regexp_matches(trim(minutes), '^([0-9]+):([0-9]{2})(:[0-9]*)?$') THEN CAST(regexp_extract(trim(minutes), '^([0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(trim(minutes), '^[0-9]+:([0-9]{2})', 1) AS DOUBLE) / 60 END AS minutes_dec, coalesce(fgm2,0)+coalesce(fgm3,0) AS fgm, coalesce(fga2,0)+coalesce(fga3,0) AS fga FROM players)
SELECT game_id, team, player_id, minutes_dec,
  coalesce(fgm::DOUBLE / nullif(fga, 0), 0) AS fg_pct,
  coalesce((fgm + 0.5*coalesce(fgm3,0)) / nullif(fga, 0), 0) AS efg_pct,
  coalesce(coalesce(pts,0) / nullif(2*(fga + 0.44*coalesce(fta,0)), 0), 0) AS ts_pct,
  coalesce(coalesce(pts,0) / nullif(minutes_dec, 0), 0) AS pts_per_min,
  coalesce(coalesce(ast,0) / nullif(minutes_dec, 0), 0) AS ast_per_min
FROM m
