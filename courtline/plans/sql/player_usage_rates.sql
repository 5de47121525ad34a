WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
mins AS (SELECT *, CASE WHEN regexp_matches(trim(minutes), '^(\d+):(\d{2})(:\d*)?$')
    THEN CAST(regexp_extract(trim(minutes), '^(\d+):(\d{2})(:\d*)?$', 1) AS DOUBLE)
       + CAST(regexp_extract(trim(minutes), '^(\d+):(\d{2})(:\d*)?$', 2) AS DOUBLE) / 60.0 END AS min_dec
  FROM clean),
sides AS (SELECT game_id, team,
    sum(coalesce(fga2,0)) + sum(coalesce(fga3,0)) + 0.44 * sum(coalesce(fta,0)) + sum(coalesce(tov,0)) AS side_plays,
    sum(coalesce(min_dec, 0.0)) AS side_min
  FROM mins GROUP BY game_id, team),
pg AS (SELECT p.season, p.player_id, p.min_dec,
    coalesce(p.fga2,0) + coalesce(p.fga3,0) + 0.44 * coalesce(p.fta,0) + coalesce(p.tov,0) AS plays,
    s.side_plays, s.side_min
  FROM mins p LEFT JOIN sides s USING (game_id, team)
  WHERE p.player_id <> 'TEAM' AND NOT coalesce(upper(trim(p.minutes)) = 'DNP', false)),
agg AS (SELECT season, player_id, count(*)::BIGINT AS games, sum(plays) AS plays, sum(side_plays) AS side_plays,
    avg(CASE WHEN side_plays <> 0 THEN plays / side_plays END) AS mean_game_share,
    sum(plays) FILTER (WHERE min_dec IS NOT NULL) AS t_plays,
    sum(side_plays) FILTER (WHERE min_dec IS NOT NULL) AS t_side_plays,
    sum(side_min) FILTER (WHERE min_dec IS NOT NULL) AS t_side_min,
    sum(min_dec) AS t_min
  FROM pg GROUP BY season, player_id)
SELECT season, player_id, games, plays, side_plays,
  CASE WHEN side_plays <> 0 THEN plays / side_plays END AS usage_share,
  mean_game_share,
  CASE WHEN 5.0 * t_min * t_side_plays <> 0 THEN 100.0 * t_plays * t_side_min / (5.0 * t_min * t_side_plays) END AS usage_pct
FROM agg
