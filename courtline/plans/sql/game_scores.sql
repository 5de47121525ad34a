WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
players AS (SELECT * FROM clean WHERE player_id <> 'TEAM'),
played AS (SELECT * FROM players WHERE NOT coalesce(upper(trim(minutes)) = 'DNP', false))
SELECT game_id, team, player_id, (coalesce(pts,0) + 0.4*(coalesce(fgm2,0)+coalesce(fgm3,0)) - 0.7*(coalesce(fga2,0)+coalesce(fga3,0)) - 0.4*(coalesce(fta,0)-coalesce(ftm,0)) + 0.7*coalesce(reb,0) + 0.7*coalesce(ast,0) + coalesce(stl,0) + 0.7*coalesce(blk,0) - coalesce(tov,0))::DOUBLE AS game_score,
  (pts + 0.7*reb + 0.7*ast + stl + 0.7*blk - 0.4*pf - tov)::DOUBLE AS game_score_simple
FROM players
