WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
players AS (SELECT * FROM clean WHERE player_id <> 'TEAM'),
played AS (SELECT * FROM players WHERE NOT coalesce(upper(trim(minutes)) = 'DNP', false)), series AS (SELECT *, CASE WHEN regexp_matches(trim(minutes), '^([0-9]+):([0-9]{2})(:[0-9]*)?$') THEN CAST(regexp_extract(trim(minutes), '^([0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(trim(minutes), '^[0-9]+:([0-9]{2})', 1) AS DOUBLE) / 60 END AS minutes_dec, (coalesce(pts,0) + 0.4*(coalesce(fgm2,0)+coalesce(fgm3,0)) - 0.7*(coalesce(fga2,0)+coalesce(fga3,0)) - 0.4*(coalesce(fta,0)-coalesce(ftm,0)) + 0.7*coalesce(reb,0) + 0.7*coalesce(ast,0) + coalesce(stl,0) + 0.7*coalesce(blk,0) - coalesce(tov,0))::DOUBLE AS game_score, coalesce((coalesce(fgm2,0)+coalesce(fgm3,0))::DOUBLE / nullif(coalesce(fga2,0)+coalesce(fga3,0), 0), 0) AS fg_pct, row_number() OVER (PARTITION BY season, player_id ORDER BY round_no, game_id) AS game_num FROM players)
SELECT season, player_id, game_id, avg(pts) OVER w AS pts_expanding, avg(fg_pct) OVER w AS fg_expanding
FROM series WINDOW w AS (PARTITION BY season, player_id ORDER BY game_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
