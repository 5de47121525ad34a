WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
g AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) rn FROM games) WHERE rn = 1),
s AS (SELECT game_id, max(season) season,
  max(CASE WHEN is_home THEN team END) home_team, max(CASE WHEN NOT is_home THEN team END) away_team,
  sum(CASE WHEN is_home THEN coalesce(pts,0) END)::BIGINT home_pts, sum(CASE WHEN NOT is_home THEN coalesce(pts,0) END)::BIGINT away_pts
  FROM clean GROUP BY game_id),
r AS (SELECT g.league_id, s.season, s.home_team, s.away_team, s.home_pts, s.away_pts,
  least(s.home_team, s.away_team) AS team_a, greatest(s.home_team, s.away_team) AS team_b
  FROM s LEFT JOIN g USING (game_id) WHERE s.home_team IS NOT NULL AND s.away_team IS NOT NULL)
SELECT league_id, season, team_a, team_b,
  count(*)::BIGINT AS games,
  count(*) FILTER (WHERE home_team = team_a)::BIGINT AS a_home_games,
  count(*) FILTER (WHERE (home_team = team_a AND home_pts > away_pts) OR (away_team = team_a AND away_pts > home_pts))::BIGINT AS a_wins,
  count(*) FILTER (WHERE (home_team = team_b AND home_pts > away_pts) OR (away_team = team_b AND away_pts > home_pts))::BIGINT AS b_wins,
  count(*) FILTER (WHERE home_pts = away_pts)::BIGINT AS draws,
  sum(CASE WHEN home_team = team_a THEN home_pts ELSE away_pts END)::BIGINT AS a_points,
  sum(CASE WHEN home_team = team_a THEN away_pts ELSE home_pts END)::BIGINT AS b_points,
  (sum(CASE WHEN home_team = team_a THEN home_pts ELSE away_pts END) - sum(CASE WHEN home_team = team_a THEN away_pts ELSE home_pts END))::BIGINT AS a_margin
FROM r GROUP BY league_id, season, team_a, team_b
