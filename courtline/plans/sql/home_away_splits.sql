WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
players AS (SELECT * FROM clean WHERE player_id <> 'TEAM'),
played AS (SELECT *, (coalesce(pts,0) + 0.4*(coalesce(fgm2,0)+coalesce(fgm3,0)) - 0.7*(coalesce(fga2,0)+coalesce(fga3,0)) - 0.4*(coalesce(fta,0)-coalesce(ftm,0)) + 0.7*coalesce(reb,0) + 0.7*coalesce(ast,0) + coalesce(stl,0) + 0.7*coalesce(blk,0) - coalesce(tov,0))::DOUBLE AS gs,
                  coalesce(fga2,0) + coalesce(fga3,0) + 0.44*coalesce(fta,0) AS att
           FROM players WHERE NOT coalesce(upper(trim(minutes)) = 'DNP', false)),
sides AS (
  SELECT season, player_id,
    count(*) FILTER (WHERE is_home) AS home_games,
    avg(pts) FILTER (WHERE is_home) AS home_pts,
    avg(gs) FILTER (WHERE is_home) AS home_game_score,
    sum(coalesce(pts,0)) FILTER (WHERE is_home) / nullif(2 * sum(att) FILTER (WHERE is_home), 0) AS home_ts_pct,
    count(*) FILTER (WHERE NOT is_home) AS away_games,
    avg(pts) FILTER (WHERE NOT is_home) AS away_pts,
    avg(gs) FILTER (WHERE NOT is_home) AS away_game_score,
    sum(coalesce(pts,0)) FILTER (WHERE NOT is_home) / nullif(2 * sum(att) FILTER (WHERE NOT is_home), 0) AS away_ts_pct
  FROM played GROUP BY season, player_id)
SELECT *, home_game_score - away_game_score AS game_score_gap FROM sides
