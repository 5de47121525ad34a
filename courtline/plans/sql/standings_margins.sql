WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
s AS (SELECT game_id, max(season) season, max(round_no) round_no,
  max(CASE WHEN is_home THEN team END) home_team, max(CASE WHEN NOT is_home THEN team END) away_team,
  sum(CASE WHEN is_home THEN coalesce(pts,0) END)::BIGINT home_pts, sum(CASE WHEN NOT is_home THEN coalesce(pts,0) END)::BIGINT away_pts
  FROM clean GROUP BY game_id),
res AS (SELECT * FROM s WHERE home_team IS NOT NULL AND away_team IS NOT NULL),
sides AS (SELECT season, home_team AS team, home_pts - away_pts AS diff FROM res
          UNION ALL SELECT season, away_team, away_pts - home_pts FROM res),
teams AS (SELECT DISTINCT season, team FROM sides),
bands AS (SELECT * FROM (VALUES ('1-5', 1, 5), ('6-10', 6, 10), ('11-15', 11, 15), ('16+', 16, 1000000)) b(band, lo, hi))
SELECT t.season, t.team, b.band,
  count(x.diff) FILTER (WHERE x.diff > 0) AS won, count(x.diff) FILTER (WHERE x.diff < 0) AS lost
FROM teams t CROSS JOIN bands b
LEFT JOIN sides x ON x.season = t.season AND x.team = t.team AND abs(x.diff) BETWEEN b.lo AND b.hi
GROUP BY t.season, t.team, b.band
