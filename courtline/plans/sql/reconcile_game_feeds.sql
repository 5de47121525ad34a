WITH cur AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1),
listed AS (SELECT game_id, home_team AS team, status FROM cur UNION SELECT game_id, away_team, status FROM cur),
clean AS (SELECT * FROM boxscores QUALIFY row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) = 1),
box AS (SELECT game_id, team, CASE WHEN count(pts) = count(*) THEN sum(pts)::BIGINT END AS box_pts FROM clean GROUP BY ALL),
per AS (SELECT * FROM period_scores QUALIFY row_number() OVER (PARTITION BY game_id, team, period ORDER BY ingested_at DESC) = 1),
scored AS (SELECT game_id, team, CASE WHEN list_has_all(list(period), [1, 2, 3, 4]) THEN sum(pts)::BIGINT END AS period_pts
           FROM per GROUP BY ALL)
SELECT game_id, team, status, box_pts, period_pts,
  CASE WHEN status IS NULL THEN 'unlisted'
       WHEN status <> 'final' AND box.game_id IS NULL AND scored.game_id IS NULL THEN 'unplayed'
       WHEN status <> 'final' THEN 'unexpected'
       WHEN box_pts IS NULL OR period_pts IS NULL THEN 'incomplete'
       WHEN box_pts <> period_pts THEN 'differs' ELSE 'ok' END AS verdict
FROM listed FULL JOIN box USING (game_id, team) FULL JOIN scored USING (game_id, team)
